WITH holdings AS (
    SELECT s.book, close_dt, customer_id, sum(balance) AS held
    FROM (${both_books}) s JOIN (${month_closes}) c ON c.book = s.book AND close_dt = process_dt
    GROUP BY ALL
    HAVING held > 0
),
ranked AS (
    SELECT *, count(*) OVER everyone AS n, sum(held) OVER everyone AS total,
           row_number() OVER falling AS place, sum(held) OVER falling - held AS ahead
    FROM holdings
    WINDOW everyone AS (PARTITION BY book, close_dt),
           falling AS (PARTITION BY book, close_dt ORDER BY held DESC, customer_id)
)
SELECT book, close_dt, n AS customers, total::BIGINT AS balance,
       sum(pow(held / total, 2)) AS hhi,
       sum((2 * (n + 1 - place) - n - 1) * held) / (n * total) AS gini,
       sum(held) FILTER (place <= ceil(n / 100)) / total AS top_percent_share,
       count(*) FILTER (2 * ahead < total) AS customers_for_half
FROM ranked
GROUP BY book, close_dt, n, total
