-- uses: drops
SELECT *, recent_drops / 30 AS drop_rate, if(recent_drops > 3, 'FAIL', 'CONTINUE') AS decision,
       if(recent_drops > 0, 'FAIL', 'CONTINUE') AS default_decision
FROM drops
