-- uses: updates
SELECT seq, record_key, kind, record_ts FROM updates AS this
WHERE NOT EXISTS (
    SELECT 1 FROM updates AS twin
    WHERE twin.record_key = this.record_key AND twin.kind = this.kind AND twin.seq < this.seq
      AND twin.customer_id IS NOT DISTINCT FROM this.customer_id AND twin.payload_ts IS NOT DISTINCT FROM this.payload_ts
      AND twin.person IS NOT DISTINCT FROM this.person AND twin.email IS NOT DISTINCT FROM this.email
      AND twin.phone IS NOT DISTINCT FROM this.phone
      AND abs(epoch_us(twin.record_ts) - epoch_us(this.record_ts)) <= 10000000)
