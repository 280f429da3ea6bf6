-- uses: decoded_log
SELECT topic, partition_id, log_offset, record_ts, reason,
       (SELECT count(*) FROM decoded_log AS earlier
        WHERE earlier.reason IS NOT NULL AND earlier.partition_id = this.partition_id
          AND earlier.record_ts >= this.record_ts - INTERVAL 30 SECOND
          AND (earlier.record_ts, earlier.topic, earlier.log_offset) < (this.record_ts, this.topic, this.log_offset)
       ) AS recent_drops
FROM decoded_log AS this WHERE reason IS NOT NULL
