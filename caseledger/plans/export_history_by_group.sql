WITH uncleaned AS ({{effective_history}})
SELECT GrupoTrabalho, count(*) AS n_rows,
       count(*) FILTER (contains(texto, chr(10))) AS n_multiline,
       coalesce(sum(length(texto)), 0)::BIGINT AS text_chars,
       min(MenorLancamentoPrincipal) AS first_posted, max(MenorLancamentoPrincipal) AS last_posted
FROM ({{cleaned_history}})
GROUP BY ALL
