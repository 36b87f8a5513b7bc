-- uses: profiles, entity_tags
WITH tagged AS (SELECT tag, id, profile AS p FROM profiles JOIN entity_tags USING (id))
SELECT tag, id, list_sum(p)::BIGINT AS core_total
FROM tagged own
WHERE NOT EXISTS (
    SELECT 1 FROM tagged rival
    WHERE rival.tag = own.tag AND list_sum(rival.p) > list_sum(own.p)
      AND rival.p[1] >= own.p[1] AND rival.p[2] >= own.p[2] AND rival.p[3] >= own.p[3]
      AND rival.p[4] >= own.p[4] AND rival.p[5] >= own.p[5] AND rival.p[6] >= own.p[6]
)
