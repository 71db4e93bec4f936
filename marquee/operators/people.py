"""User and staff views: profiles, principals, searches, pages and access review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import contains_ci, page_count, staff_field
from marquee.sources.tables import TableSet


def _branch_names(t: TableSet) -> DataFrame:
    return t.branches.select(
        F.col("branch_id").alias("_bid"), "branch_name", "branch_code"
    )


def user_profiles(t: TableSet, keys: DataFrame | None = None) -> DataFrame:
    """Every user with employment details and the employing branch's name and code."""
    u = t.users
    if keys is not None:
        u = u.join(keys.select("user_id"), "user_id", "left_semi")
    u = u.select(
        "user_id", "username", "email", "full_name", "role", "is_active",
        staff_field("staff_id").alias("staff_id"),
        staff_field("branch_id").alias("staff_branch_id"),
        staff_field("position").alias("position"),
        staff_field("employee_code").alias("employee_code"),
        staff_field("department").alias("department"),
        staff_field("start_date").alias("start_date"),
        staff_field("end_date").alias("end_date"),
        staff_field("is_active").alias("staff_active"),
    )
    return u.join(_branch_names(t), F.col("staff_branch_id") == F.col("_bid"), "left").drop("_bid")


def active_principals(t: TableSet) -> DataFrame:
    """Active users as sign-in principals with their branch and position."""
    u = t.users.where(F.col("is_active")).select(
        "user_id", "username", "email", "full_name", "role",
        staff_field("branch_id").alias("branch_id"),
        staff_field("position").alias("staff_position"),
    )
    b = _branch_names(t).withColumn("_hit", F.lit(True))
    return u.join(b, F.col("branch_id") == F.col("_bid"), "left").select(
        "user_id", "username", "email", "full_name", "role", "branch_id", "staff_position",
        F.when(F.col("_hit"), F.struct("branch_name", "branch_code")).alias("branch_info"),
    )


def _with_branch(users: DataFrame, t: TableSet) -> DataFrame:
    b = t.branches.select(F.col("branch_id").alias("_bid"), "branch_name")
    return users.join(b, F.col("branch_id") == F.col("_bid"), "left").drop("_bid")


def search_users(t: TableSet, term: str) -> DataFrame:
    """Users whose username, e-mail or full name contains ``term`` (case-insensitive, literal)."""
    u = t.users.where(
        contains_ci("username", term) | contains_ci("email", term) | contains_ci("full_name", term)
    ).select(
        "user_id", "username", "email", "full_name", "role", "is_active",
        staff_field("branch_id").alias("branch_id"),
        staff_field("position").alias("position"),
    )
    return _with_branch(u, t).orderBy("username", "user_id")


def users_page(t: TableSet, page: int = 1, limit: int = 10, search: str | None = None,
               role: str | None = None, is_active: bool | None = None) -> DataFrame:
    """One page of users, newest first, with the total count and page count.

    The page is a top-k (``TakeOrderedAndProject``), so only ``page * limit`` rows per task
    are kept; the total is a separate count over the same filters.
    """
    u = t.users
    if search:
        u = u.where(contains_ci("username", search) | contains_ci("email", search)
                    | contains_ci("full_name", search))
    if role is not None:
        u = u.where(F.col("role") == role)
    if is_active is not None:
        u = u.where(F.col("is_active") == F.lit(is_active))
    order = [F.col("created_at").desc(), F.col("user_id")]
    rows = (
        u.orderBy(*order).offset((page - 1) * limit).limit(limit)
        .select(
            "user_id", "username", "email", "full_name", "role", "is_active", "created_at",
            staff_field("branch_id").alias("branch_id"),
            staff_field("position").alias("position"),
        )
    )
    total = u.agg(F.count(F.lit(1)).alias("total"))
    return (
        _with_branch(rows, t)
        .crossJoin(total)
        .withColumn("total_pages", page_count(F.col("total"), limit))
        .orderBy(*order)
    )


def recent_users(t: TableSet, k: int = 5) -> DataFrame:
    """The ``k`` newest accounts."""
    return (
        t.users.select("user_id", "username", "email", "role", "created_at")
        .orderBy(F.col("created_at").desc(), "user_id")
        .limit(k)
    )


def user_role_stats(t: TableSet) -> DataFrame:
    """Per role: users, active users and verified users."""
    return (
        t.users.groupBy("role")
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            F.count_if(F.coalesce("is_active", F.lit(False))).alias("active_users"),
            F.count_if(F.coalesce("email_verified", F.lit(False))).alias("verified_users"),
        )
        .orderBy("role")
    )


def email_clashes(t: TableSet) -> DataFrame:
    """Mailboxes (trimmed, lower-cased e-mail) held by two or more accounts."""
    return (
        t.users.where(F.col("email").isNotNull())
        .select(F.lower(F.trim("email")).alias("email_key"), "user_id")
        .groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("user_count"),
             F.sort_array(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("user_count") >= 2)
    )


CAPABILITIES = ["list_rooms", "edit_rooms", "edit_seats", "manage_showtimes"]


def branch_entitlements(t: TableSet) -> DataFrame:
    """Access review: (user_id, branch_id, capability) for active users.

    Staff rules apply at the branch of the staff record; ADMIN rights apply at every
    branch, so admins are paired with the branch list (a small, fixed-size table).
    """
    users = t.users.where(F.col("is_active"))
    position = F.lower(F.coalesce(staff_field("position"), F.lit("")))
    role = F.col("role")
    manager_like = position.contains("manager") | position.contains("trưởng")
    list_rooms = role.isin("MANAGER", "ADMIN") | manager_like
    branches = t.branches.select("branch_id")
    at_branch = users.where(F.col("staff").isNotNull()).join(
        branches, staff_field("branch_id") == F.col("branch_id")
    )
    local = at_branch.select(
        "user_id", "branch_id",
        F.array_compact(F.array(
            F.when(list_rooms, F.lit("list_rooms")),
            F.when(list_rooms, F.lit("edit_rooms")),
            F.when(position.contains("manager"), F.lit("edit_seats")),
            F.when(role == "MANAGER", F.lit("manage_showtimes")),
        )).alias("caps"),
    ).select("user_id", "branch_id", F.explode("caps").alias("capability"))
    admins = users.where(role == "ADMIN").select("user_id")
    everywhere = admins.crossJoin(branches).select(
        "user_id", "branch_id",
        F.explode(F.array(F.lit("edit_rooms"), F.lit("manage_showtimes"))).alias("capability"),
    )
    return local.unionByName(everywhere).distinct()


def customer_value(t: TableSet) -> DataFrame:
    """Per mailbox, what its paid bookings are worth; case and padding of the address don't matter."""
    def mailbox(column: str) -> Column:
        return F.lower(F.trim(F.col(column))).alias("email_key")

    spent = (t.payments.where(F.col("payment_status") == "SUCCESS")
             .groupBy("booking_id").agg(F.sum("final_amount").alias("spent")))
    genres = t.showtimes.select("showtime_id", "movie_id").join(t.movies.select("movie_id", "genre_id"), "movie_id")
    paid = (t.bookings.where(F.col("status") == "CONFIRMED")
            .select("booking_id", "showtime_id", mailbox("customer_email"), "ticket_quantity", "created_at")
            .join(spent, "booking_id").join(genres.select("showtime_id", "genre_id"), "showtime_id", "left"))
    # One row per mailbox and genre first; the favourite is then a minimum, not a sorted window.
    per_genre = paid.groupBy("email_key", "genre_id").agg(
        F.count("*").alias("bookings"), F.sum("ticket_quantity").alias("tickets"), F.sum("spent").alias("spent"),
        F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    liked = F.when(F.col("genre_id").isNotNull(), F.struct((-F.coalesce("tickets", F.lit(0))).alias("n"), "genre_id"))
    totals = per_genre.groupBy("email_key").agg(
        F.sum("bookings").alias("booking_count"), F.coalesce(F.sum("tickets"), F.lit(0)).alias("ticket_count"),
        F.sum("spent").cast("decimal(18,2)").alias("total_spent"), F.min("first").alias("first_booking_at"),
        F.max("last").alias("last_booking_at"), F.min(liked)["genre_id"].alias("favourite_genre_id"))
    accounts = t.users.groupBy(mailbox("email")).agg(F.min("user_id").alias("user_id"))
    return totals.join(accounts, "email_key", "left").select(
        "email_key", "user_id", "booking_count", "ticket_count", "total_spent", "first_booking_at", "last_booking_at",
        "favourite_genre_id")
