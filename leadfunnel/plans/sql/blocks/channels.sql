raw_params AS (
  SELECT activity_id, webpage_url, nullif(query_parameters, '') AS q, nullif(referrer_url, '') AS r FROM attrs
),
params AS (
  SELECT activity_id, webpage_url, (CASE WHEN contains(q, 'utm_source=') THEN (CASE WHEN regexp_matches(q, 'utm_source=\s*(.*?)\s*&') THEN regexp_extract(q, 'utm_source=\s*(.*?)\s*&', 1) END)
         WHEN contains(r, 'source=') THEN (CASE WHEN regexp_matches(r, 'source=\s*(.*?)\s*&') THEN regexp_extract(r, 'source=\s*(.*?)\s*&', 1) END)
         WHEN q IS NOT NULL OR r IS NOT NULL THEN 'Direct' END) AS src0, (CASE WHEN contains(q, 'utm_medium=') THEN (CASE WHEN regexp_matches(q, 'utm_medium=\s*(.*?)\s*&') THEN regexp_extract(q, 'utm_medium=\s*(.*?)\s*&', 1) END)
         WHEN contains(r, 'medium=') THEN (CASE WHEN regexp_matches(r, 'medium=\s*(.*?)\s*&') THEN regexp_extract(r, 'medium=\s*(.*?)\s*&', 1) END)
         WHEN q IS NOT NULL OR r IS NOT NULL THEN 'Direct' END) AS med0 FROM raw_params
),
normed AS (
  SELECT activity_id, webpage_url, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(src0, '\pP', ' ', 'g')), '[\pL\p{Nd}\p{Nl}\pM]+|[^\pL\p{Nd}\p{Nl}\pM]+'), lambda t: CASE WHEN t IN ('com', 'www', 'co', 'nl', 'uk', 'org', 'au', 'nz', 'be') THEN '' ELSE t END), '') AS src1, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(med0, '\pP', ' ', 'g')), '[\pL\p{Nd}\p{Nl}\pM]+|[^\pL\p{Nd}\p{Nl}\pM]+'), lambda t: CASE WHEN t IN ('com', 'www', 'co', 'nl', 'uk', 'org', 'au', 'nz', 'be') THEN '' ELSE t END), '') AS med1 FROM params
),
canon AS (
  SELECT activity_id, webpage_url, (CASE WHEN contains(src1, 'email') THEN 'email' WHEN contains(src1, 'google') THEN 'google'
      WHEN contains(src1, 'linkedin') THEN 'linkedin' WHEN contains(src1, 'facebook') THEN 'facebook'
      WHEN contains(src1, 'twitter') THEN 'twitter' ELSE src1 END) AS source, (CASE WHEN contains(med1, 'email') THEN 'email' WHEN contains(med1, 'google') THEN 'google'
      WHEN contains(med1, 'linkedin') THEN 'linkedin' WHEN contains(med1, 'facebook') THEN 'facebook'
      WHEN contains(med1, 'twitter') THEN 'twitter' ELSE med1 END) AS medium FROM normed
),
sm AS (
  SELECT activity_id, webpage_url, source, medium,
    trim(regexp_replace(CASE WHEN source IS NOT NULL AND medium IS NOT NULL AND source <> medium
                             THEN source || ' ' || medium ELSE coalesce(source, medium) END,
                        '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')) AS source_medium
  FROM canon
),
channels AS (
  SELECT activity_id, webpage_url, source, medium, source_medium,
    CASE WHEN source_medium IS NULL THEN NULL
      WHEN contains(source_medium, 'referral') THEN 'referral'
      WHEN contains(source_medium, 'cpc') AND (contains(source_medium, 'google') OR contains(source_medium, 'adwords')
           OR contains(source_medium, 'bing') OR contains(source_medium, 'adform') OR contains(source_medium, 'appwiki')) THEN 'Paid Search'
      WHEN contains(source_medium, 'cpc') AND (contains(source_medium, 'social') OR contains(source_medium, 'facebook')
           OR contains(source_medium, 'twitter') OR contains(source_medium, 'linkedin')) THEN 'Paid Social'
      WHEN contains(source_medium, 'social') OR contains(source_medium, 'blog') OR contains(source_medium, 'facebook')
           OR contains(source_medium, 'twitter') OR contains(source_medium, 'linkedin') THEN 'social'
      WHEN contains(source_medium, 'email') OR contains(source_medium, 'e mail') THEN 'email'
      WHEN contains(source_medium, 'direct') THEN 'direct'
      WHEN contains(source_medium, 'banner') OR contains(source_medium, 'display') THEN 'display'
      WHEN contains(source_medium, 'print') OR contains(source_medium, 'asset') THEN 'print'
      WHEN contains(source_medium, 'phone') THEN 'phone'
      ELSE 'other' END AS channel
  FROM sm
)
