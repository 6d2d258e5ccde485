FROM ({{effective_history}})
WHERE GrupoTrabalho IN (10, 20, 40, 70)
  AND MenorLancamentoPrincipal >= '2025-01-01' AND MenorLancamentoPrincipal < '2025-12-16'
