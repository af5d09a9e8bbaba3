-- modelling_table_counts: DuckDB statement of the same result, used to test the Spark job.
WITH
{{versions}},
{{spine}},
{{events}},
{{attributes}},
{{channels}},
cc AS (
  SELECT lead_id, opportunity_id,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'referral') AS pos_referral,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'paid_search') AS pos_paid_search,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'paid_social') AS pos_paid_social,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'social') AS pos_social,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'email') AS pos_email,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'direct') AS pos_direct,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'display') AS pos_display,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'print') AS pos_print,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'phone') AS pos_phone,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'other') AS pos_other,
    count(*) FILTER (WHERE polarity = 'Positive_Mkto' AND lvl = 'na') AS pos_na,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'referral') AS neg_referral,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'paid_search') AS neg_paid_search,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'paid_social') AS neg_paid_social,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'social') AS neg_social,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'email') AS neg_email,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'direct') AS neg_direct,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'display') AS neg_display,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'print') AS neg_print,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'phone') AS neg_phone,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'other') AS neg_other,
    count(*) FILTER (WHERE polarity = 'Negative_Mkto' AND lvl = 'na') AS neg_na
  FROM (SELECT e.*, coalesce(replace(lower(ch.channel), ' ', '_'), 'na') AS lvl
        FROM enriched2 e LEFT JOIN channels ch ON ch.activity_id = e.id)
  GROUP BY lead_id, opportunity_id
),
mcounts AS (
  SELECT s.account_id, s.opportunity_id, s.contact_id, s.qo, cc.pos_referral, cc.pos_paid_search, cc.pos_paid_social, cc.pos_social, cc.pos_email, cc.pos_direct, cc.pos_display, cc.pos_print, cc.pos_phone, cc.pos_other, cc.pos_na, cc.neg_referral, cc.neg_paid_search, cc.neg_paid_social, cc.neg_social, cc.neg_email, cc.neg_direct, cc.neg_display, cc.neg_print, cc.neg_phone, cc.neg_other, cc.neg_na
  FROM spine s LEFT JOIN cc ON cc.lead_id = s.lead_id AND cc.opportunity_id = s.opportunity_id
)
SELECT * FROM mcounts
