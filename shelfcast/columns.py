"""Column name constants shared by operators, learners and jobs."""

IS_TRAIN = "is_train"
ROW_ID = "row_id"
# Training and scoring rows are numbered separately, so both columns are needed to uniquely identify a row.
ROW_KEY = (IS_TRAIN, ROW_ID)
# The same key, ordered for joins and grouping. Spark sorts efficiently only if the first column has high cardinality.
ROW_JOIN_KEY = (ROW_ID, IS_TRAIN)

FEATURES = "features"
LABEL = "label"
PREDICTION = "prediction"

MODEL = "model_name"
SEED = "random_state"
FOLD = "fold"
