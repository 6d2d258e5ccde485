SELECT run_id, id_tramitacao, id_workflow_instancia, count(*) AS n_rows,
       count(DISTINCT content) AS n_versions,
       min(line_no) AS kept_line_no, max(line_no) AS last_line_no,
       arg_min(content, line_no) IS DISTINCT FROM arg_max(content, line_no) AS outdated
FROM (SELECT *, struct_pack({{history_columns}}) AS content FROM extract_rows)
GROUP BY 1, 2, 3 HAVING n_rows > 1
