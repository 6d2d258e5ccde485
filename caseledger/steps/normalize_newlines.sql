SELECT id_tramitacao, regexp_replace(COLUMNS('evento|texto'), '\r\n|\r', chr(10), 'g')
FROM ({{strip_control_chars}})
