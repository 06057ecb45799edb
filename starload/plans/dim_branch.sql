-- Branch dimension: each distinct branch code once.
SELECT DISTINCT branch_id FROM erp_branch WHERE branch_id IS NOT NULL
