SELECT * EXCLUDE (vitima_leve, vitima_moderada, vitima_grave, vitimas_sem_info)
FROM {project_curated}
