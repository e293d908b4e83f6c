WITH rules AS (
    SELECT * REPLACE (nullif(upper(trim(tycod, ' ')), '') AS tycod, nullif(trim(phrase, ' '), '') AS phrase)
    FROM alert_rules
    WHERE recipient != ''
)
SELECT recipient, eid, num_1, ad_ts, as_of, rule_id
FROM published_boards AS shown, rules
WHERE eid IS NOT NULL AND num_1 != '' AND coalesce(xdts, '') = ''
  AND left(ad_ts, 14) >= strftime(as_of - INTERVAL 2 HOUR, '%Y%m%d%H%M%S')
  AND NOT (rules.esz IS NULL AND rules.tycod IS NULL AND phrase IS NULL AND min_units IS NULL)
  AND (rules.esz IS NULL OR rules.esz = shown.esz)
  AND (rules.tycod IS NULL OR rules.tycod = upper(trim(shown.tycod, ' ')))
  AND (min_units IS NULL OR min_units <= coalesce(unit_count, 0))
  AND (phrase IS NULL OR contains(
      translate(comments, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))
QUALIFY row_number() OVER (PARTITION BY recipient, eid, num_1, ad_ts ORDER BY as_of, rule_id) = 1
