-- Arrival delay per group.
SELECT group_name, count(*) AS rows,
       count(*) FILTER (WHERE trunc(epoch_us(received_at - ts) / 1000000) > 300) AS late_rows,
       CAST(max(trunc(epoch_us(received_at - ts) / 1000000)) AS BIGINT) AS max_delay_s
FROM metric_samples GROUP BY group_name
