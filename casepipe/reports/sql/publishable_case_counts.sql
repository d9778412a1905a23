-- Each case withholds the fewest attributes that put it among five cases which had to withhold as many.
WITH described AS (
    SELECT id_de_caso, fecha_reporte_web,
           strftime(coalesce(fecha_diagnostico, fecha_reporte_web), '%Y-%m') AS a1,
           regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS a2,
           regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS a3,
           floor(edad / CASE unidad_medida WHEN 2 THEN 12 WHEN 3 THEN 365 ELSE 1 END)::INT AS age,
           CASE WHEN age BETWEEN 0 AND 79 THEN concat(age // 10 * 10, '-', age // 10 * 10 + 9)
                WHEN age BETWEEN 80 AND 120 THEN '80+' ELSE 'unknown' END AS a4,
           upper(trim(sexo, ' ')) AS a5
    FROM case_reports
    WHERE a1 IS NOT NULL
), patients AS (
    SELECT DISTINCT ON (id_de_caso) * FROM described
    ORDER BY fecha_reporte_web DESC NULLS LAST, a1 DESC, a2 DESC NULLS LAST, a3 DESC NULLS LAST, a4 DESC,
             a5 DESC NULLS LAST
), step5 AS (SELECT *, count(*) OVER (PARTITION BY a1, a2, a3, a4, a5) >= 5 AS show5 FROM patients),
   step4 AS (SELECT *, show5 OR count(*) OVER (PARTITION BY show5, a1, a2, a3, a4) >= 5 AS show4 FROM step5),
   step3 AS (SELECT *, show4 OR count(*) OVER (PARTITION BY show4, a1, a2, a3) >= 5 AS show3 FROM step4),
   step2 AS (SELECT *, show3 OR count(*) OVER (PARTITION BY show3, a1, a2) >= 5 AS show2 FROM step3),
   step1 AS (SELECT *, show2 OR count(*) OVER (PARTITION BY show2, a1) >= 5 AS show1 FROM step2)
SELECT if(show1, a1, NULL) AS anio_mes, if(show2, a2, NULL) AS departamento, if(show3, a3, NULL) AS ciudad_municipio,
       if(show4, a4, NULL) AS age_band, if(show5, a5, NULL) AS sexo,
       5 - (show1::INT + show2::INT + show3::INT + show4::INT + show5::INT) AS withheld, count(*) AS cases
FROM step1
GROUP BY ALL
