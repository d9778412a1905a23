-- The number, mean and lower median of the days from diagnosis to recovery.
SELECT count(duration) AS n_registros, avg(duration) AS promedio_dias, quantile_disc(duration, 0.5)::INT AS mediana_dias
FROM (SELECT fecha_recuperado::DATE - fecha_diagnostico::DATE AS duration FROM case_reports)
