SELECT hit_seq, trim(referrer, $SPACE) AS referrer, authority
FROM parsed
WHERE trim(referrer, $SPACE) <> '' AND internal IS NOT TRUE
