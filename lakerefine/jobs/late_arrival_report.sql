SELECT CAST(timezone('UTC', _airbyte_emitted_at) AS DATE) AS emitted_day, count(*) AS n_rows,
       CAST(count_if(c_reference_date IS NULL) AS BIGINT) AS n_unknown_capture,
       CAST(coalesce(count_if(epoch_us(_airbyte_emitted_at) - epoch_us(c_reference_date) > CAST(172800000000 AS BIGINT)), 0) AS BIGINT) AS n_late,
       max(epoch_us(_airbyte_emitted_at) - epoch_us(c_reference_date)) / 3600000000.0 AS max_delay_hours
FROM bronze_cleaned GROUP BY 1
