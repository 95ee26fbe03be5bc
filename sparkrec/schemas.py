"""Explicit schemas of the input tables and of the training samples.

Reading with a declared schema skips inference, fixes the types at the scan and
lets Parquet prune every column a job does not touch.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATING_UPLOADS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PIXEL_COUNT = 784
PIXEL_COLUMNS = [f"px_{i:03d}" for i in range(PIXEL_COUNT)]

DIGITS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
    + [T.StructField(c, T.ShortType()) for c in PIXEL_COLUMNS]
)

ITEM_VECTOR_LINES = T.StructType([T.StructField("line", T.StringType())])

TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("tuning_job", T.StringType()),
    T.StructField("trial_name", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("objective", T.DoubleType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
])

RUN_LOGS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

TENSOR_VALUES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

PREDICTIONS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("example_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_uploads": RATING_UPLOADS,
    "digits": DIGITS,
    "item_vector_lines": ITEM_VECTOR_LINES,
    "trials": TRIALS,
    "run_logs": RUN_LOGS,
    "tensor_values": TENSOR_VALUES,
    "predictions": PREDICTIONS,
    "requests": REQUESTS,
}

# The 27 training-sample columns, in output order.
SAMPLE_FIELDS = [
    ("item_id", T.LongType()),
    ("user_id", T.LongType()),
    ("rating", T.DoubleType()),
    ("ts", T.LongType()),
    ("label", T.IntegerType()),
    ("release_year", T.IntegerType()),
    ("item_genre_1", T.StringType()),
    ("item_genre_2", T.StringType()),
    ("item_genre_3", T.StringType()),
    ("item_rating_count", T.LongType()),
    ("item_rating_mean", T.DoubleType()),
    ("item_rating_std", T.DoubleType()),
    ("recent_item_1", T.LongType()),
    ("recent_item_2", T.LongType()),
    ("recent_item_3", T.LongType()),
    ("recent_item_4", T.LongType()),
    ("recent_item_5", T.LongType()),
    ("user_rating_count", T.LongType()),
    ("user_year_mean", T.IntegerType()),
    ("user_year_std", T.DoubleType()),
    ("user_rating_mean", T.DoubleType()),
    ("user_rating_std", T.DoubleType()),
    ("user_genre_1", T.StringType()),
    ("user_genre_2", T.StringType()),
    ("user_genre_3", T.StringType()),
    ("user_genre_4", T.StringType()),
    ("user_genre_5", T.StringType()),
]
SAMPLE_COLUMNS = [name for name, _ in SAMPLE_FIELDS]
SAMPLES = T.StructType([T.StructField(n, t) for n, t in SAMPLE_FIELDS])

# The fixed genre vocabulary; a genre's position in this list is its index 0..18.
GENRES = [
    "Film-Noir", "Action", "Adventure", "Horror", "Romance", "War", "Comedy",
    "Western", "Documentary", "Sci-Fi", "Drama", "Thriller", "Crime", "Fantasy",
    "Animation", "IMAX", "Mystery", "Children", "Musical",
]

# The seven numeric model inputs of a sample.
NUMERIC_FEATURES = [
    "release_year", "item_rating_count", "item_rating_mean", "item_rating_std",
    "user_rating_count", "user_rating_mean", "user_rating_std",
]
