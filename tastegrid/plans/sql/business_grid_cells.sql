SELECT business_id,
       CASE WHEN floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
             AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
            THEN CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER)
            ELSE -1 END AS cell
FROM businesses
