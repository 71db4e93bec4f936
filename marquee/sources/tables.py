"""Declared schemas of the ticketing tables and a typed, lazy loader.

Every job reads its inputs through :class:`TableSet`, so the scans are typed once and
Catalyst still sees plain Parquet relations: filters and projections written later in a
job reach the scan (``PushedFilters``/``ReadSchema`` in the plan).

Two logs are delivered at least once: ``checkin_history`` (key ``history_id``) and
``requests`` (key ``request_id``). Redelivered rows are identical copies, so
:meth:`TableSet.table` drops them by key unless ``raw=True`` is asked for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MULTIPLIER = T.DecimalType(5, 2)


_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "decimal(18,2)": MONEY,
    "decimal(5,2)": MULTIPLIER,
    "array<bigint>": T.ArrayType(T.LongType()),
}


def _schema(spec: str) -> T.StructType:
    """A struct from ``"name type, name type, ..."`` with the simple types above.

    The one nested column, ``users.staff``, is written ``staff STAFF``.
    """
    fields = []
    for item in spec.replace("decimal(18,2)", "decimal(18|2)").replace("decimal(5,2)", "decimal(5|2)").split(","):
        name, kind = item.split()
        kind = kind.replace("|", ",")
        fields.append(T.StructField(name, STAFF if kind == "STAFF" else _SIMPLE[kind], True))
    return T.StructType(fields)


STAFF = T.StructType([
    T.StructField("staff_id", T.LongType()),
    T.StructField("branch_id", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

#: Declared schemas, in the column order of the stored tables.
SCHEMAS: dict[str, T.StructType] = {
    "branches": _schema(
        "branch_id string, branch_code string, branch_name string, address string, city string, "
        "district string, phone string, email string, opening_time string, closing_time string, "
        "facilities string, manager_id bigint, status string"
    ),
    "rooms": _schema(
        "room_id string, branch_id string, room_code string, room_name string, total_seats int, "
        "room_type string, screen_type string, facilities string, status string"
    ),
    "seats": _schema(
        "seat_id bigint, room_id string, seat_row string, seat_number int, seat_type_id string, "
        "type_name string, price_multiplier decimal(5,2), color_code string, x_position int, "
        "y_position int, status string"
    ),
    "genres": _schema("genre_id string, genre_name string, description string"),
    "movies": _schema(
        "movie_id string, title string, description string, duration int, genre_id string, "
        "director string, cast string, language string, subtitle string, poster_url string, "
        "trailer_url string, rating string, release_date date, end_date date, status string, "
        "total_revenue decimal(18,2), total_tickets_sold bigint, created_at timestamp, "
        "updated_at timestamp"
    ),
    "users": _schema(
        "user_id bigint, username string, email string, full_name string, phone string, "
        "date_of_birth date, role string, is_active boolean, email_verified boolean, "
        "last_login timestamp, created_at timestamp, updated_at timestamp, staff STAFF"
    ),
    "showtimes": _schema(
        "showtime_id string, movie_id string, branch_id string, room_id string, "
        "start_time timestamp, end_time timestamp, base_price decimal(18,2), available_seats int, "
        "booked_seats int, status string, revenue decimal(18,2), created_at timestamp, "
        "updated_at timestamp"
    ),
    "bookings": _schema(
        "booking_id string, showtime_id string, branch_id string, customer_email string, "
        "customer_phone string, customer_name string, total_amount decimal(18,2), "
        "final_amount decimal(18,2), ticket_quantity int, booking_reference string, "
        "status string, expires_at timestamp, created_at timestamp, updated_at timestamp"
    ),
    "tickets": _schema(
        "ticket_id bigint, ticket_number string, booking_id string, showtime_id string, "
        "branch_id string, seat_id bigint, seat_number string, seat_type string, "
        "unit_price decimal(18,2), final_price decimal(18,2), customer_email string, "
        "customer_name string, qr_code_data string, status string, checked_in boolean, "
        "checked_in_at timestamp, checked_in_by string, created_at timestamp, "
        "updated_at timestamp"
    ),
    "payments": _schema(
        "payment_id string, booking_id string, amount decimal(18,2), final_amount decimal(18,2), "
        "payment_method string, payment_status string, paid_amount decimal(18,2), "
        "paid_at timestamp"
    ),
    "checkin_history": _schema(
        "history_id bigint, ticket_id bigint, ticket_number string, action string, "
        "old_status string, new_status string, action_by string, action_timestamp timestamp, "
        "device_info string, ip_address string, notes string"
    ),
    "requests": _schema(
        "request_id string, request_ts timestamp, command string, showtime_id string, "
        "movie_id string, branch_id string, room_id string, start_time string, "
        "base_price decimal(18,2), customer_email string, customer_phone string, "
        "customer_name string, seat_ids array<bigint>, booking_id string, "
        "payment_method string, paid_amount decimal(18,2), ticket_number string, "
        "action_by string"
    ),
}

#: Logs delivered at least once, with the key whose copies are identical rows.
REDELIVERED_KEYS: dict[str, str] = {"checkin_history": "history_id", "requests": "request_id"}

#: Appended by the bulk-change jobs; not part of the delivered snapshot.
TICKET_HISTORY = _schema(
    "ticket_id bigint, ticket_number string, old_status string, new_status string, "
    "action string, action_by string, action_timestamp timestamp, request_id string"
)
SEAT_INVENTORY = _schema(
    "showtime_id string, seat_id bigint, status string, booking_id string, "
    "locked_until timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Where a table lies when ``data_dir`` names several folders, the newest first, with commas between.

    That is the newest whole version of the table, and the rows added to it in folders newer than that.
    """
    folders, found = data_dir.split(","), []
    for folder in folders[:-1]:
        for path in (table_path(folder, name), added_path(folder, name)):
            at = spark._jvm.org.apache.hadoop.fs.Path(path)
            if at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at):
                found.append(path)
                if path == table_path(folder, name):
                    return found
    return [*found, table_path(folders[-1], name)]


def added_path(folder: str, name: str) -> str:
    """Location of rows to add to an older version of a table."""
    return os.path.join(folder, f"{name}_added.parquet")


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Typed scan of one table.

    Parquet is read with the declared schema, so the scan itself enforces column types and
    files whose columns cannot be read as declared fail the read. Other formats (``json``,
    ``csv``, ``jdbc``) go through the same reader and are cast to the schema.
    """
    schema = SCHEMAS[name]
    reader = spark.read.options(**(options or {}))
    if fmt == "parquet":
        return reader.schema(schema).parquet(*table_paths(spark, data_dir, name))
    if fmt == "jdbc":
        return typed(reader.format("jdbc").option("dbtable", name).load(), schema)
    return typed(reader.format(fmt).schema(schema).load(table_path(data_dir, name)), schema)


class TableSet:
    """The bundle of tables a job reads, loaded lazily and typed.

    ``data_dir`` may name several folders with commas between, the newest first (see
    :func:`table_paths`), such as the target of a change job and the folder it read.

    With ``fmt="jdbc"`` and ``options`` (url, user, ...) the tables are read from a database
    table of the same name and cast to the declared schema.

    ``t.tickets`` or ``t["tickets"]`` returns the table; logs come without redelivered
    copies. ``overrides`` replaces a table by a DataFrame (new state from an earlier job,
    or rows a test builds). ``clean_logs=True`` declares the logs already deduplicated
    (for instance read from the table the ingest job writes), which saves a shuffle.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 overrides: dict[str, DataFrame] | None = None, fmt: str = "parquet",
                 clean_logs: bool = False, options: dict[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.clean_logs = clean_logs
        self.options = dict(options or {})
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def raw(self, name: str) -> DataFrame:
        """The table as delivered, copies included."""
        if name in self._tables:
            return self._tables[name]
        if self.data_dir is None and self.fmt != "jdbc":
            raise KeyError(f"table {name!r} was neither given nor has a folder to read from")
        return read_table(self.spark, self.data_dir, name, self.fmt, self.options)

    def has_copies(self, name: str) -> bool:
        """Whether the table may hold redelivered copies (logs not yet deduplicated)."""
        return name in REDELIVERED_KEYS and not self.clean_logs

    def table(self, name: str) -> DataFrame:
        df = self.raw(name)
        return df.dropDuplicates([REDELIVERED_KEYS[name]]) if self.has_copies(name) else df

    def where(self, name: str, condition) -> DataFrame:
        """Rows of a table that meet ``condition``, each once.

        Copies are equal rows, so the filter comes first: it reaches the scan, and only what
        passes is shuffled.
        """
        df = self.raw(name).where(condition)
        return df.dropDuplicates([REDELIVERED_KEYS[name]]) if self.has_copies(name) else df

    def distinct_rows(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` (derived from the raw log ``name``) without copies.

        Redelivered copies are identical rows, so a plain ``distinct`` over any projection
        that keeps the key removes them. Applied after a join, it reuses the join's
        partitioning instead of shuffling the log by its key first.
        """
        return df.distinct() if self.has_copies(name) else df

    def with_tables(self, **tables: DataFrame) -> "TableSet":
        """A copy whose given tables are replaced (used to chain bulk changes)."""
        merged = dict(self._tables)
        merged.update(tables)
        return TableSet(self.spark, self.data_dir, merged, self.fmt, self.clean_logs, self.options)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS and name not in self._tables:
            raise AttributeError(name)
        return self.table(name)
