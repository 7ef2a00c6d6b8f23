-- uses: calls, memberships
WITH monthly AS (
    SELECT date_trunc('month', block_date)::DATE AS month, protocol, count(*) AS n
    FROM calls JOIN memberships USING (target) GROUP BY ALL
)
SELECT this.month, this.protocol, this.n AS calls, this.n / sum(this.n) OVER (PARTITION BY this.month) AS share,
       rank() OVER (PARTITION BY this.month ORDER BY this.n DESC) AS rank,
       this.n - coalesce(before.n, 0) AS calls_change
FROM monthly AS this
LEFT JOIN monthly AS before ON before.protocol = this.protocol AND before.month = this.month - INTERVAL 1 MONTH
