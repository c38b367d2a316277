-- uses: read_snapshot
SELECT *, dense_rank() OVER (ORDER BY dumped_at, file_name) AS dump_no
FROM read_snapshot
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, user_id)
