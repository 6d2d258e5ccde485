SELECT run_id, work_groups,
       coalesce(start_date, DATE '2025-01-01') AS first_day,
       run_date - greatest(coalesce(exclude_last_days, 30), 0) AS cutoff,
       CASE WHEN cutoff <= first_day THEN 'empty_range'
            WHEN coalesce(list_count(work_groups), 0) = 0 THEN 'no_groups' END AS problem
FROM refresh_runs
