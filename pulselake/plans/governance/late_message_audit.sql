-- The messages more than ten seconds behind the greatest time at any lower offset.
SELECT
    msg_offset,
    msg_time,
    max(msg_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 10 SECONDS AS watermark_time,
    (epoch_us(watermark_time) - epoch_us(msg_time)) // 1000 AS late_ms
FROM repo_messages
QUALIFY msg_time < watermark_time
