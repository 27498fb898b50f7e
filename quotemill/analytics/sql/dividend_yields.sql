WITH splits AS (
    SELECT * FROM notices WHERE action_type = 'split'
      AND ex_date < (SELECT greatest(max(ingestion_date), DATE '2026-06-02') FROM priced_bars)
), dividends AS (
    SELECT paid.ticker, paid.amount / coalesce(product(splits.amount), 1) AS amount
    FROM notices paid LEFT JOIN splits ON splits.ticker = paid.ticker AND splits.ex_date > paid.ex_date
    WHERE paid.action_type = 'dividend' AND paid.ex_date BETWEEN '2025-06-02' AND '2026-06-01'
    GROUP BY paid.ticker, paid.ex_date, paid.amount
), closes AS (
    SELECT bars.ticker, date, bars.close / coalesce(product(amount), 1) AS close
    FROM (SELECT * FROM priced_bars WHERE date <= '2026-06-01'
          QUALIFY date = max(date) OVER (PARTITION BY ticker)) bars
    LEFT JOIN splits ON splits.ticker = bars.ticker AND ex_date > date AND ex_date >= ingestion_date
    GROUP BY bars.ticker, date, bars.close
)
SELECT ticker, date, close, count(*)::INT AS payments, sum(amount) AS dividends,
       sum(amount) / close AS dividend_yield
FROM closes JOIN dividends USING (ticker)
GROUP BY ticker, date, close
