WITH monthly AS (
    SELECT drug_class, claim_month, year(claim_date) * 12 + month(claim_date) AS number,
           count(*) AS claim_count, sum(paid_amount) AS spend
    FROM kept_claims GROUP BY ALL
)
SELECT this.drug_class, this.claim_month, this.claim_count,
       this.spend::DECIMAL(28, 2) AS total_spend,
       (this.spend + coalesce(back_1.spend, 0) + coalesce(back_2.spend, 0))::DECIMAL(28, 2)
           AS trailing_3m_spend,
       CASE WHEN back_1.spend > 0 THEN (this.spend - back_1.spend) / back_1.spend END
           AS month_growth,
       CASE WHEN back_12.spend > 0 THEN (this.spend - back_12.spend) / back_12.spend END
           AS year_growth
FROM monthly AS this
LEFT JOIN monthly AS back_1
    ON back_1.drug_class = this.drug_class AND back_1.number = this.number - 1
LEFT JOIN monthly AS back_2
    ON back_2.drug_class = this.drug_class AND back_2.number = this.number - 2
LEFT JOIN monthly AS back_12
    ON back_12.drug_class = this.drug_class AND back_12.number = this.number - 12
