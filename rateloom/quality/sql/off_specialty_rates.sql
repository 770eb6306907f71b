WITH codes AS (
    SELECT tin_id, specialty, billing_code_type || '|' || billing_code AS code, count(*) AS offers
    FROM base_offers JOIN tin_specialties USING (tin_id) GROUP BY ALL
),
shares AS (
    SELECT specialty, code, tins, count(*) AS holders
    FROM codes JOIN (SELECT specialty, count(DISTINCT tin_id) AS tins FROM codes GROUP BY ALL)
        USING (specialty)
    GROUP BY ALL
),
verdicts AS (
    SELECT a.specialty, code, bool_or(5 * a.holders * b.tins < b.holders * a.tins) AS is_off
    FROM shares a JOIN shares b USING (code) GROUP BY ALL
)
SELECT tin_id, specialty, count(*) AS code_count,
       coalesce(list(code ORDER BY code) FILTER (is_off), []) AS off_codes,
       coalesce(sum(offers) FILTER (is_off), 0)::BIGINT AS off_offer_count
FROM codes JOIN verdicts USING (specialty, code) GROUP BY tin_id, specialty
