WITH domains AS (
    SELECT candidate_id, min(nullif(lower(trim(split_part(email, '@', -1), ' ')), '')) AS domain
    FROM candidates
    WHERE contains(email, '@')
    GROUP BY candidate_id
),
labelled AS (
    SELECT
        offers.*,
        coalesce(strftime(created_timestamp, '%Y-%m'), 'UNKNOWN') AS period,
        coalesce(domain, 'UNKNOWN') AS provider
    FROM offers
    LEFT JOIN domains USING (candidate_id)
)
SELECT
    coalesce(period, 'ALL') AS month,
    coalesce(provider, 'ALL') AS email_domain,
    count(*) AS total_offers,
    count(sent_timestamp) AS sent,
    count(viewed_timestamp) AS viewed,
    count(signed_timestamp) AS signed,
    count(accepted_timestamp) AS accepted,
    coalesce(round_even(accepted / nullif(signed, 0) * 100, 2), 0) AS acceptance_rate_pct,
    signed > 0 AND acceptance_rate_pct < 70 AS needs_review
FROM labelled
GROUP BY CUBE (period, provider)
HAVING count(*) > 0
