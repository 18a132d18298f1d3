SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", "timestamp", timestamp_type
FROM topic_log WHERE topic IN ('lines.raw', 'messages.numbered')
