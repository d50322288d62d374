-- uses: lines_by_version
SELECT * EXCLUDE (version_no, loaded_now, is_new) FROM lines_by_version WHERE version_no = 3 AND order_id IS NOT NULL
