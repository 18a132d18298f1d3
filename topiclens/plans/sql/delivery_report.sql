SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
       printf('sent record(key=%s value=%s) metadata(partition=%d, offset=%d)',
              coalesce(decode(key), 'null'), coalesce(decode(value), 'null'), partition, "offset") AS line
FROM topic_log WHERE topic = 'messages.numbered'
