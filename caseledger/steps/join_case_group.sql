SELECT t.*, grupo_trabalho FROM tramitacao t JOIN ({{filter_work_groups}}) ON pj = id_processo
