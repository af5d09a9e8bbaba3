"""Study constants: instants, thresholds, rule lists and level lists.

Everything here is data, not logic. Operators take these values as arguments,
so a caller can run the same jobs with other rules or dates.
"""

from __future__ import annotations

import datetime as _dt

# The training snapshot is "the end of 2021-03-31": a version is valid when it
# starts before this instant and ends at or after it.
SNAPSHOT_END = _dt.datetime(2021, 4, 1, 0, 0, 0)

# Study cohort: opportunities whose PSL date is strictly later than this.
COHORT_PSL_AFTER = _dt.datetime(2018, 10, 31, 23, 59, 59)

# Scoring cohort: opportunities created strictly later than this.
NEW_COHORT_CREATED_AFTER = _dt.datetime(2021, 3, 31, 23, 59, 59)

# Opportunity eligibility rules.
TARGET_BUSINESS_UNIT = 200000
EXCLUDED_PROCESS_STAGE = 100000010
EXCLUDED_SALES_PROCESS = "Existing Customer"
EXCLUDED_CREATION_SOURCE = "Automatic re-engagement"

# Marketing activity types dropped before enrichment.
DENIED_ACTIVITY_TYPES = (
    3, 12, 13, 22, 24, 25, 27, 32, 37, 38, 39, 40, 41, 46, 47, 101, 102, 104,
    108, 110, 111, 112, 113, 114, 115, 123, 145, 300, 302,
    100001, 100002, 100003, 100004, 100005, 100006, 100007, 100010, 100022,
)

# Activity types whose events count as positive marketing engagement.
POSITIVE_ACTIVITY_TYPES = (1, 2, 10, 11, 147, 100021)
POSITIVE_LABEL = "Positive_Mkto"
NEGATIVE_LABEL = "Negative_Mkto"

# Activity type ids used as separate counts in the logistic regression.
LOGISTIC_ACTIVITY_TYPES = (1, 2, 9, 10, 11, 147, 100021)
# Column names of the activity types that are counted on their own.
ACTIVITY_TYPE_NAMES = {1: "visit_webpage", 2: "fill_out_form", 9: "unsubscribe_email", 10: "open_email",
                       11: "click_email", 147: "linkedin_form", 100021: "video_view"}
# Account business size bands, smallest first.
BUSINESS_SIZE_LEVELS = ("Less than $25 M", "Between $25 and $200 M", "Between $200 and $500 M", "More than $500 M")
# Spine rows with more marketing events than this are very active.
INACTIVITY_MAX_ACTIVITIES = 10

# Attribute names widened from the entity-attribute-value rows, and the
# column each one becomes.
ATTRIBUTE_COLUMNS = (
    ("Webpage URL", "webpage_url"),
    ("Query Parameters", "query_parameters"),
    ("Referrer URL", "referrer_url"),
    ("Form Name", "form_name"),
    ("Video watched (percentage)", "video_percentage"),
    ("Video link", "video_link"),
)

# Sales activity rules.
SALES_EXCLUDED_STATUS = "Sent"
SALES_EXCLUDED_TYPES = ("new_partnerreadiness", "new_pipelineupdate")
SALES_TARGET_TYPES = ("contact", "account", "opportunity")
SALES_TYPE_RECODE = {"new_consultancycall": "othercall", "new_discoverycall": "othercall"}

# Visit priorities counted as sales touches.
VISIT_PRIORITIES = ("Hot", "Warm", "Cold")

# Profile cleaning.
TERRITORY_RECODE = {"Benelx": "Benelux"}
UNKNOWN_CLASSIFICATION = "Unknown"
PRESENCE_UNKNOWN = "Not known yet"
PRESENCE_MISSING = "Not known yet/missing"
RARE_LEVEL = "Other"
RARE_MIN_CONTACTS = 1000

# Revenue buckets: [0, 120e9) in steps of 5e9, labelled by the lower bound in billions.
REVENUE_STEP = 5e9
REVENUE_LIMIT = 1.2e11
# Employee buckets: [lo, hi) intervals between these breaks, labelled by lo.
EMPLOYEE_BREAKS = (0, 50, 100, 250, 500, 1000, 5000, 680000)

# Ordered levels used for display and for declared pivots.
RECENCY_LEVELS = ("3days", "7days", "30days", "30daysplus")
POLARITY_PREFIX = (("Positive_Mkto", "pos"), ("Negative_Mkto", "neg"))

# Campaign parameter cleaning: stop words removed as whole words, then the
# first canonical name found replaces the whole value.
SOURCE_STOP_WORDS = ("com", "www", "co", "nl", "uk", "org", "au", "nz", "be")
CANONICAL_SOURCES = ("email", "google", "linkedin", "facebook", "twitter")

# Traffic channel rules on "source medium", first match wins. Each rule is
# (label, groups): every group must match, a group matches when the value
# contains any of its terms.
CHANNEL_RULES = (
    ("referral", (("referral",),)),
    ("Paid Search", (("cpc",), ("google", "adwords", "bing", "adform", "appwiki"))),
    ("Paid Social", (("cpc",), ("social", "facebook", "twitter", "linkedin"))),
    ("social", (("social", "blog", "facebook", "twitter", "linkedin"),)),
    ("email", (("email", "e mail"),)),
    ("direct", (("direct",),)),
    ("display", (("banner", "display"),)),
    ("print", (("print", "asset"),)),
    ("phone", (("phone",),)),
)
CHANNEL_DEFAULT = "other"
# Channel levels as pivot column suffixes; "na" holds events without a channel.
CHANNEL_LEVELS = (
    "referral", "paid_search", "paid_social", "social", "email", "direct",
    "display", "print", "phone", "other", "na",
)

# Page topic rules on the webpage URL, case-sensitive, first match wins.
# (label, how, terms): how is "contains" (any term) or "equals" (any term).
TOPIC_RULES = (
    ("Blog", "contains", ("blog",)),
    ("White Paper", "contains", ("_wp_",)),
    ("Fact Sheet", "contains", ("_fs_",)),
    ("Products", "contains", ("/products/", "/productos/", "/produkte/", "/producten/")),
    ("E-commerce/Solutions", "contains",
     ("/e-commerce", "/comercio-electronico/", "/solucion/", "/solutions/", "/oplossingen/", "/loesung/")),
    ("Resources", "contains", ("resources", "recursos", "ressourcen")),
    ("Homepage", "equals", ("/", "/nl/", "/de/", "/es/")),
    ("Events", "contains", ("events",)),
    ("Recruitment", "contains", ("/jobs/", "/careers/")),
    ("Webinar", "contains", ("_webinar",)),
    ("Industries", "contains", ("/industries/", "/industria/", "/industrie/")),
    ("Customers", "contains", ("/customers/", "/kunden/", "/klanten/", "/clientes/")),
    ("Thank you Page", "contains", ("_ty_",)),
    ("Demo", "contains", ("demo",)),
)
TOPIC_DEFAULT = "Other"

# Content type rules, case-insensitive, first match wins:
# (label, input, terms) where input is "url" (webpage URL) or "asset"
# (the event's primary attribute value).
CONTENT_RULES = (
    ("roi", "url", ("roi",)),
    ("b2b buyer", "url", ("buyer", "koper", "einkauf")),
    ("beginners handbook", "asset", ("beginner",)),
    ("industry focus", "url", ("indust",)),
    ("digital transformation", "url", ("transf",)),
)
CONTENT_DEFAULT = "Other"

# Model settings.
SPLIT_SEED = 1998
FOLD_SEED = 1984
TRAIN_SHARE = 0.7
N_FOLDS = 10
POSITIVE_WEIGHT = 5.5
TREE_DEPTH = 6
LEARNING_RATE = 0.5
DEFAULT_TREES = 2453
# Trees without a lower loss on held-out accounts after which boosting stops.
STOP_AFTER = 1000
TUNE_TREE_RANGE = (1, 10000)
TUNE_CANDIDATES = 5
SMALL_TREE_COUNTS = (1, 25, 50, 75, 100)
SHAP_TOP = 30
IMPORTANCE_TOP = 10
PD_GRID_POINTS = 20
SAMPLE_ACCOUNTS = 50
SAMPLE_SEED = 1
