SELECT topic, count(DISTINCT partition_id) AS partition_count,
       (SELECT coalesce(string_agg(setting || '=' || coalesce(setting_value, ''), ',' ORDER BY setting), '')
        FROM topic_settings WHERE topic_settings.topic = topic_partitions.topic AND NOT is_default) AS configs
FROM topic_partitions GROUP BY topic
