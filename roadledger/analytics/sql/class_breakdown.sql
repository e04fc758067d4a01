WITH once AS (
    SELECT DISTINCT cod_concessionaria, num_ocorrencia, injured, deaths,
           ifnull(classes.canonical, @clean(desc_class_acid_concessionaria)) AS classe,
           ifnull(subclasses.canonical, @clean(desc_tipo_acid_concessionaria)) AS subclasse
    FROM {final_details} detail
    JOIN {accidents} accident USING (cod_concessionaria, num_ocorrencia)
    LEFT JOIN label_lookups classes
      ON classes.lookup_name = 'class'
     AND classes.raw_value = @clean(desc_class_acid_concessionaria)
    LEFT JOIN label_lookups subclasses
      ON subclasses.lookup_name = 'subclass'
     AND subclasses.raw_value = @clean(desc_tipo_acid_concessionaria)
)
SELECT classe, subclasse, count(*) AS accidents, sum(injured)::BIGINT AS injured,
       sum(deaths)::BIGINT AS deaths, 100 * sum(deaths) / count(*) AS deaths_per_100,
       count(*) / sum(count(*)) OVER (PARTITION BY classe) AS share_of_class
FROM once
GROUP BY classe, subclasse
