SELECT * FROM curt
