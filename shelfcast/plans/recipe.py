"""Column names and constants shared by all jobs in the retail pipeline."""

ITEM = "item_identifier"
WEIGHT = "item_weight"
FAT = "item_fat_content"
VISIBILITY = "item_visibility"
ITEM_TYPE = "item_type"
PRICE = "item_mrp"
OUTLET = "outlet_identifier"
OPENING_YEAR = "outlet_establishment_year"
SIZE = "outlet_size"
LOCATION = "outlet_location_type"
OUTLET_TYPE = "outlet_type"
SALES = "item_outlet_sales"
CATEGORY = "item_category"
PREDICTED_SALES = "predicted_sales"

RAW_NUMERIC_COLS = (WEIGHT, VISIBILITY, PRICE, OPENING_YEAR)

# Column headers of the submission CSV file.
SUBMISSION_HEADERS = {
    ITEM: "Item_Identifier",
    OUTLET: "Outlet_Identifier",
    PREDICTED_SALES: "Item_Outlet_Sales",
}

# An item's category is its identifier prefix. One category is non-edible, regardless of its recorded fat content.
CATEGORY_PREFIX_LENGTH = 2
NON_EDIBLE_CATEGORY = "NC"
NON_EDIBLE = "Non-Edible"

# Maps the raw fat content values reported by outlets to canonical values.
FAT_CONTENT_MAPPING = {
    "Low Fat": "Low Fat",
    "low fat": "Low Fat",
    "LF": "Low Fat",
    "Regular": "Regular",
    "reg": "Regular",
}

REPORTING_YEAR = 2013
NEW_OUTLET_YEARS = 10
GROCERY = "Grocery Store"
PRICE_BAND_EDGES = (0, 50, 100, 150, 200, 250, 300)

# Cross-validation is repeated for each seed. Encoding and tuning use the first seed only.
SEEDS = (42, 123, 999)
N_FOLDS = 5
N_TUNING_FOLDS = 3

# Columns for count encoding, label encoding and target encoding (single keys and pairs).
COUNT_ENCODED_KEYS = (ITEM_TYPE, OUTLET, CATEGORY, ITEM)
LABEL_ENCODED_KEYS = (FAT, ITEM_TYPE, OUTLET, SIZE, LOCATION, OUTLET_TYPE, CATEGORY)
TARGET_ENCODED_KEYS = (ITEM_TYPE, OUTLET, CATEGORY, OUTLET_TYPE, LOCATION, ITEM)
TARGET_ENCODED_PAIRS = (
    (ITEM, OUTLET),
    (ITEM, OUTLET_TYPE),
    (CATEGORY, OUTLET),
    (CATEGORY, OUTLET_TYPE),
    (ITEM_TYPE, OUTLET_TYPE),
    (FAT, OUTLET_TYPE),
)
TARGET_ENCODING_COLS = (
    *(f"{key}_te" for key in TARGET_ENCODED_KEYS),
    *(f"{first}_x_{second}_te" for first, second in TARGET_ENCODED_PAIRS),
)
# Weight of the prior, in rows, when shrinking a key's mean sales towards the global mean.
SMOOTHING = 20

# Unsmoothed training sales statistics joined to every row.
SALES_STATISTICS = (
    "outlet_sales_mean",
    "outlet_sales_std",
    "outlet_sales_median",
    "item_sales_mean",
    "item_sales_std",
)

# Maps each price percentile feature to its grouping column.
PRICE_RANKS = {"mrp_outlet_percentile": OUTLET, "mrp_category_percentile": CATEGORY}

# The interaction features and their two factors.
INTERACTIONS = {
    "mrp_x_outlettype": (PRICE, "outlet_type_code"),
    "mrp_x_visibility": (PRICE, VISIBILITY),
    "age_x_visibility": ("outlet_age", VISIBILITY),
    "mrp_x_outletage": (PRICE, "outlet_age"),
    "weight_x_visibility": (WEIGHT, VISIBILITY),
    "fat_x_mrp": ("item_fat_content_code", PRICE),
    "outlettype_x_age": ("outlet_type_code", "outlet_age"),
    "mrp_x_outletmeansales": (PRICE, "outlet_sales_mean"),
}

# The 56 features, in model input order.
FEATURE_NAMES = (
    WEIGHT,
    "item_fat_content_code",
    VISIBILITY,
    "item_type_code",
    PRICE,
    "outlet_identifier_code",
    "outlet_size_code",
    "outlet_location_type_code",
    "outlet_type_code",
    "item_category_code",
    "outlet_age",
    "is_new_outlet",
    "is_grocery",
    "item_visibility_meanratio",
    "outlet_mean_visibility",
    "visibility_vs_outlet",
    "item_mrp_log",
    "price_per_weight",
    *PRICE_RANKS,
    "mrp_cluster",
    "outlet_item_count",
    "outlet_mean_mrp",
    "outlet_mrp_std",
    "category_mean_mrp",
    "item_mrp_vs_category",
    "item_outlet_spread",
    *(f"{key}_count" for key in COUNT_ENCODED_KEYS),
    *SALES_STATISTICS,
    *TARGET_ENCODING_COLS,
    *INTERACTIONS,
)

# The ridge stacker's L2 penalty, and its weight in the final blend with the weighted mean.
RIDGE_ALPHA = 5.0
RIDGE_BLEND_WEIGHT = 0.6

# Predictions are capped slightly above this quantile of the training sales.
CAP_QUANTILE = 0.999
CAP_MARGIN = 1.05
