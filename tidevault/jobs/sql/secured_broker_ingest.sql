-- Without a live broker.
SELECT 'archive:' || topic AS source, topic, kafka_partition, count(*) AS messages,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM broker_messages
WHERE topic IN ('agents', 'booking_line', 'claims', 'customers', 'policies', 'risk_assessment')
GROUP BY ALL
