SELECT CAST(({{draft_rule_id}}) AS BIGINT) AS rule_id, count(*) AS candidates,
       count(*) FILTER (WHERE delta <> 0) AS affected,
       count(DISTINCT fdm4_store) FILTER (WHERE delta <> 0) AS stores,
       count(*) FILTER (WHERE delta <> 0 AND above_msrp) AS above_msrp,
       CAST(round(min(delta) FILTER (WHERE delta <> 0), 4) AS DECIMAL(12,4)) AS min_delta,
       CAST(round(max(delta) FILTER (WHERE delta <> 0), 4) AS DECIMAL(12,4)) AS max_delta,
       CAST(round(avg(delta) FILTER (WHERE delta <> 0), 4) AS DECIMAL(12,4)) AS avg_delta
FROM ({{price_rule_preview}}) p
