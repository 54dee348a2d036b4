WITH totals AS {{stored_totals}}
SELECT * FROM {{pie_shares}}
