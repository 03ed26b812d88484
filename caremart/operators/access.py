"""Roles, permissions and menu hierarchies as joins over the account tables.

``roles`` carries each role's grants as arrays (``permission_codes``,
``menu_ids``); they are exploded into edge rows so that every question is
a join or an aggregate. Per-user results are distributed aggregates;
arrays built per user hold only the codes being checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from caremart.session import run_dir
from caremart.sources.ledger import Ledger

# Role codes by priority, best first; any other code ranks after them.
ROLE_PRIORITY = ["superadmin", "admin", "user", "guest"]
GUEST_CODE, GUEST_NAME = "guest", "访客"
# Codes that pass every permission check.
ADMIN_CODES = ["admins:manage", "admins:view"]


def _links(user_role: DataFrame) -> DataFrame:
    return user_role.select("user_id", "role_id").dropDuplicates()


def primary_role(user_role: DataFrame, roles: DataFrame) -> DataFrame:
    """Best role per user by code priority, then smallest role id; unknown role ids are ignored."""
    prio = F.coalesce(*[F.when(F.col("code") == c, F.lit(i)) for i, c in enumerate(ROLE_PRIORITY)],
                      F.lit(len(ROLE_PRIORITY)))
    r = roles.select(F.col("id").alias("role_id"), "code", "name", prio.alias("_p"))
    best = (_links(user_role).join(r, "role_id")
            .groupBy("user_id").agg(F.min(F.struct("_p", "role_id", "code", "name")).alias("b")))
    return best.select("user_id", F.col("b.role_id").alias("role_id"), F.col("b.code").alias("role_code"),
                       F.col("b.name").alias("role_name"))


def recent_users(users: DataFrame, user_role: DataFrame, roles: DataFrame, as_of=None, days: int = 7,
                 limit: int = 10) -> DataFrame:
    """Newest undeleted sign-ups of the last ``days`` days with their primary role (guest if none)."""
    from caremart.functions.exprs import as_of_lit, interval
    t = as_of_lit(as_of)
    newest = (users.where(~F.col("is_deleted"))
              .where((F.col("date_joined") >= t - interval(days, "DAYS")) & (F.col("date_joined") <= t))
              .orderBy(F.col("date_joined").desc(), F.col("id").desc()).limit(limit))
    # Only the page's users need a role; semi-join the links to them first.
    links = _links(user_role).join(newest.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    best = primary_role(links, roles)
    return (newest.join(best, newest["id"] == best["user_id"], "left")
            .select("id", "username", "email", "date_joined",
                    F.coalesce("role_code", F.lit(GUEST_CODE)).alias("role_code"),
                    F.coalesce("role_name", F.lit(GUEST_NAME)).alias("role_name"))
            .orderBy(F.col("date_joined").desc(), F.col("id").desc()))


def role_codes(roles: DataFrame) -> DataFrame:
    """(role_id, permission_code) edges, one per distinct code of a role."""
    return roles.select(F.col("id").alias("role_id"), F.explode("permission_codes").alias("permission_code")) \
        .dropDuplicates()


def effective_permissions(users: DataFrame, user_role: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct codes each user holds through any of their roles; a superuser holds every code."""
    edges = role_codes(roles)
    ids = users.select(F.col("id").alias("user_id"), "is_superuser")
    through_roles = (_links(user_role).join(ids.where(~F.col("is_superuser")).select("user_id"), "user_id", "left_semi")
                     .join(edges, "role_id").select("user_id", "permission_code"))
    all_codes = edges.select("permission_code").distinct()
    supers = ids.where(F.col("is_superuser")).select("user_id").crossJoin(all_codes)
    return through_roles.unionByName(supers).dropDuplicates()


def entitlement_audit(users: DataFrame, user_role: DataFrame, roles: DataFrame, required: list[str],
                      require_all: bool = False) -> DataFrame:
    """Per user: whether the required codes are held (any or all), and which are missing."""
    wanted = sorted(set(required) | set(ADMIN_CODES))
    edges = role_codes(roles).where(F.col("permission_code").isin(wanted))
    # Each user's array holds only the checked codes, so its size is bounded.
    held = (_links(user_role).join(edges, "role_id")
            .groupBy("user_id").agg(F.collect_set("permission_code").alias("held")))
    req = F.array(*[F.lit(c) for c in sorted(set(required))]) if required else F.array().cast("array<string>")
    out = users.select(F.col("id").alias("user_id"), "is_superuser").join(held, "user_id", "left")
    held_col = F.coalesce(F.col("held"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(req, held_col))
    admin = F.arrays_overlap(held_col, F.array(*[F.lit(c) for c in ADMIN_CODES]))
    if require_all:
        has = F.size(missing) == 0
    else:
        has = F.arrays_overlap(held_col, req) if required else F.lit(False)
    passed = F.col("is_superuser") | F.coalesce(admin, F.lit(False)) | F.coalesce(has, F.lit(False))
    return out.select("user_id", passed.alias("passed"),
                      F.when(F.col("is_superuser"), F.array().cast("array<string>")).otherwise(missing)
                      .alias("missing"))


def default_role_backfill(users: DataFrame, user_role: DataFrame, roles: DataFrame) -> DataFrame:
    """Link rows for users with no role: superuser to superadmin, staff to admin, others to user."""
    unlinked = users.join(user_role.select(F.col("user_id").alias("id")), "id", "left_anti")
    code = (F.when(F.col("is_superuser"), F.lit("superadmin")).when(F.col("is_staff"), F.lit("admin"))
            .otherwise(F.lit("user")))
    by_code = roles.groupBy("code").agg(F.min("id").alias("role_id"))
    return (unlinked.select(F.col("id").alias("user_id"), code.alias("code"))
            .join(by_code, "code").select("user_id", "role_id"))


def append_default_roles(users: DataFrame, user_role: DataFrame, roles: DataFrame, given: Ledger) -> DataFrame:
    """Appends the missing default links to those in the ledger ``given``; returns them together with ``user_role``.

    A user who has a link in either gets none, so a second call appends nothing.
    """
    links = lambda: user_role.unionByName(given.read(user_role.schema))
    missing = default_role_backfill(users, links(), roles)
    folder = given.new_rows()
    count = Observation("links")
    missing.observe(count, F.count(F.lit(1)).alias("links")).select(
        *[(F.col(f.name) if f.name in missing.columns else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in user_role.schema]).write.parquet(folder)
    if count.get["links"]:
        given.commit(len(given.records()) + 1, folder, links=count.get["links"])
    return links()


def access_review(users: DataFrame, links: DataFrame, roles: DataFrame, menus: DataFrame) -> DataFrame:
    """Each undeleted account with its main role and how many roles, permissions and visible menus it has."""
    def per_user(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    known = _links(links).join(roles.select(F.col("id").alias("role_id")), "role_id", "left_semi")
    counts = {"roles": known, "permissions": effective_permissions(users, links, roles),
              "menus": hierarchy_visible(users, links, roles, menus)}
    out = users.where(~F.col("is_deleted")).select(F.col("id").alias("user_id"), "username")
    out = out.join(primary_role(links, roles).select("user_id", "role_code"), "user_id", "left")
    for name, rows in counts.items():
        out = out.join(per_user(rows, name), "user_id", "left")
    return out.select("user_id", "username", "role_code", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


# ------------------------------------------------------------ hierarchies

def menu_ancestry(menus: DataFrame) -> DataFrame:
    """``menu_id``, ``ancestor_id`` and ``steps`` for every menu with itself and each menu above it.

    Every round doubles the number of steps that are known, so the deepest chain takes few rounds; each one is
    written and read again. A missing parent ends the chain. In a loop each pair has its fewest steps.
    """
    spark, folder = menus.sparkSession, run_dir(menus.sparkSession)
    edges = menus.select("id", "parent_id")
    parents = edges.join(edges.select(F.col("id").alias("parent_id")), "parent_id", "left_semi").where("id <> parent_id")
    pairs = edges.select(F.col("id").alias("menu_id"), F.col("id").alias("ancestor_id"), F.lit(0).alias("steps")) \
        .unionByName(parents.select(F.col("id").alias("menu_id"), F.col("parent_id").alias("ancestor_id"),
                                    F.lit(1).alias("steps")))
    reach = 1
    while True:
        path = f"{folder}/steps-{reach}"
        pairs.write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        last = pairs.where(F.col("steps") == reach)
        if last.isEmpty():
            return pairs
        above = pairs.where("steps > 0").select(F.col("menu_id").alias("_via"), F.col("ancestor_id").alias("_above"),
                                                F.col("steps").alias("_more"))
        further = last.join(above, last["ancestor_id"] == above["_via"]).select(
            "menu_id", F.col("_above").alias("ancestor_id"), (F.col("steps") + F.col("_more")).alias("steps"))
        pairs = pairs.unionByName(further).groupBy("menu_id", "ancestor_id").agg(F.min("steps").alias("steps"))
        reach *= 2


def hierarchy_descendants(menus: DataFrame) -> DataFrame:
    """Each root with every menu below it and the number of parent steps between them.

    Menus whose chain reaches a missing parent are under no root.
    """
    roots = menus.where("parent_id is null").select(F.col("id").alias("ancestor_id"))
    return menu_ancestry(menus).join(roots, "ancestor_id", "left_semi").select(
        F.col("ancestor_id").alias("root_id"), "menu_id", F.col("steps").alias("depth"))


def refused_moves(menus: DataFrame) -> DataFrame:
    """Each menu with the parents it can't be moved under: itself and every menu below it, and how far below."""
    return menu_ancestry(menus).select(F.col("ancestor_id").alias("menu_id"), F.col("menu_id").alias("new_parent_id"),
                                       "steps")


def active_ancestry(menus: DataFrame) -> DataFrame:
    """(menu_id, visible_id) for every active menu and its active ancestors up to the first inactive one."""
    return menu_ancestry(menus.where("is_active")).select("menu_id", F.col("ancestor_id").alias("visible_id"))


def menus_by_roles(role_sets: DataFrame, roles: DataFrame, menus: DataFrame) -> DataFrame:
    """The active menus that each ``role_set`` opens, as an array ``visible``: granted ones plus their active ancestors.

    Menus listed by active roles count; only where there are none, the menus of the roles' permission codes do.
    """
    links = role_sets.select("role_set", F.explode("role_set").alias("role_id"))
    active = menus.where("is_active").select(F.col("id").alias("menu_id"), "permission_code")
    listed = roles.where("is_active").select(F.col("id").alias("role_id"), F.explode("menu_ids").alias("menu_id"))
    by_role = links.join(listed, "role_id").join(active, "menu_id", "left_semi").select("role_set", "menu_id")
    by_code = (links.join(by_role, "role_set", "left_anti").join(role_codes(roles), "role_id")
               .join(active, "permission_code").select("role_set", "menu_id"))
    return (by_role.unionByName(by_code).distinct().join(active_ancestry(menus), "menu_id")
            .groupBy("role_set").agg(F.collect_set("visible_id").alias("visible")))


def hierarchy_visible(users: DataFrame, user_role: DataFrame, roles: DataFrame, menus: DataFrame) -> DataFrame:
    """Per user, the active menus they may see; a superuser sees all.

    Users with the same roles see the same menus, so these are worked out once for each set of roles that occurs.
    """
    holders = (user_role.join(users.where(~F.col("is_superuser")).select(F.col("id").alias("user_id")), "user_id", "left_semi")
               .groupBy("user_id").agg(F.array_sort(F.collect_set("role_id")).alias("role_set")))
    opened = menus_by_roles(holders.select("role_set").distinct(), roles, menus)
    visible = holders.join(opened, "role_set").select("user_id", F.explode("visible").alias("menu_id"))
    supers = users.where("is_superuser").select(F.col("id").alias("user_id"))
    return visible.unionByName(supers.crossJoin(menus.where("is_active").select(F.col("id").alias("menu_id"))))


def hierarchy_children(menus: DataFrame) -> DataFrame:
    """Each menu with its direct children in display order; a menu whose parent is missing is a root."""
    m = menus.select("id", "parent_id", "order")
    kids = (m.where(F.col("parent_id").isNotNull())
            .groupBy("parent_id").agg(F.array_sort(F.collect_list(F.struct("order", "id"))).alias("k"))
            .select(F.col("parent_id").alias("_pid"), F.transform("k", lambda s: s["id"]).alias("children")))
    parents = m.select(F.col("id").alias("_known"))
    out = (m.join(kids, m["id"] == kids["_pid"], "left")
           .join(parents, m["parent_id"] == parents["_known"], "left"))
    return out.select(
        F.col("id").alias("menu_id"), "parent_id",
        (F.col("parent_id").isNull() | F.col("_known").isNull()).alias("is_root"),
        F.coalesce("children", F.array().cast("array<bigint>")).alias("children"))
