SELECT TIMESTAMP '2024-03-01 05:42:00' AS as_of
