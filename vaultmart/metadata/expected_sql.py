"""What the check of the load specifications returns, as DuckDB SQL. Tests compare the two."""

LOAD_PLAN = """
    WITH specs AS (
        SELECT *,
               if(type_name IN ('hub', 'link', 'dmdim'), '{1}', '2020-01-01 00:00:00') AS run_date
        FROM f_meta_tables JOIN f_meta_type ON tbl_type_id = type_id WHERE type_name IS NOT NULL
    ), steps AS (
        SELECT tbl_id, tbl_name, type_name AS layer,
               (row_number() OVER (PARTITION BY type_name ORDER BY tbl_id))::INT AS step_no,
               CASE WHEN tbl_fill_query IS NOT NULL
                    THEN replace(replace(tbl_del_query, '{0}', 'dwh'), '{1}', run_date)
               END AS delete_sql,
               replace(replace(tbl_fill_query, '{0}', 'dwh'), '{1}', run_date) AS fill_sql
        FROM specs
    ), faults AS (
        SELECT layer, min(step_no) AS first_fault FROM steps
        WHERE fill_sql IS NULL OR contains(fill_sql, '{1}') OR contains(delete_sql, '{1}')
        GROUP BY layer
    )
    SELECT steps.*, CASE WHEN step_no = first_fault THEN 'error'
                         WHEN step_no > first_fault THEN 'skipped' ELSE 'run' END AS status
    FROM steps LEFT JOIN faults USING (layer)
"""
