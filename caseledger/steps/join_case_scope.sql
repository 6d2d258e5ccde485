FROM tramitacao WHERE id_processo IN (SELECT pj FROM ({{filter_work_groups}}))
