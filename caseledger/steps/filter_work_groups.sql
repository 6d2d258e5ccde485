FROM cad_processo WHERE grupo_trabalho IN (10, 20, 40, 70)
