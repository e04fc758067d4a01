SELECT row_number() OVER (ORDER BY is_total, concessionaria)::INT AS line_no,
       concessionaria, acidentes, feridos, vitima_fatal
FROM {daily_report_backfill}
WHERE report_day = DATE '2026-11-15'
