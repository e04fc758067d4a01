SELECT * FROM {project_bi}
