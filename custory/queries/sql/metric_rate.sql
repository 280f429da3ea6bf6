-- uses: rates
SELECT metric_name, label_text, tick, increase, resets, rate FROM rates WHERE second % 15 = 0
