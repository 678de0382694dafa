WITH
{fundamentals_rows},
p AS (
    SELECT f.*, o.price_close AS close
    FROM fundamentals f JOIN ohlcv o ON o.ticker = f.ticker AND o.trade_date = f.period_end_date
), v AS (
    SELECT *, close * shares_outstanding AS mc,
           close * shares_outstanding + total_debt - cash_and_equiv AS ev,
           cfo - capex AS fcf_v, total_assets - total_liabilities AS book
    FROM p
)
SELECT ticker, period_end_date, report_type, mc, ev, current_assets - current_liabilities,
       net_income / nullif(equity, 0), net_income / nullif(total_assets, 0), ebit / nullif(book, 0),
       ebit / nullif(revenue, 0), net_income / nullif(revenue, 0), revenue / nullif(total_assets, 0),
       cfo / nullif(net_income, 0), capex / nullif(revenue, 0), fcf_v, fcf_v / nullif(revenue, 0),
       total_liabilities / nullif(equity, 0), total_liabilities / nullif(total_assets, 0),
       equity / nullif(total_assets, 0), total_assets / nullif(equity, 0), total_debt / nullif(ebit, 0),
       mc / nullif(net_income, 0), mc / nullif(fcf_v, 0), mc / nullif(equity, 0),
       ev / nullif(fcf_v, 0), ev / nullif(revenue, 0), ev / nullif(ebit, 0)
FROM v
