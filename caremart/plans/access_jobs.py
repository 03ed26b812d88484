"""Runnable account and menu jobs: each takes a session and the folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.functions.exprs import DEFAULT_AS_OF
from caremart.operators import access
from caremart.session import job_dir
from caremart.sources.ledger import Ledger
from caremart.sources.warehouse import table_scan

# The permission codes checked by the sync and export screens.
REQUIRED_CODES = ["sync:execute", "analysis:export"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return table_scan(spark, root, name)


def primary_role(spark, root):
    return access.primary_role(_t(spark, root, "user_role"), _t(spark, root, "roles"))


def recent_users(spark, root):
    return access.recent_users(_t(spark, root, "users"), _t(spark, root, "user_role"), _t(spark, root, "roles"),
                               DEFAULT_AS_OF)


def effective_permissions(spark, root):
    return access.effective_permissions(_t(spark, root, "users"), _t(spark, root, "user_role"),
                                        _t(spark, root, "roles"))


def entitlement_audit(spark, root):
    return access.entitlement_audit(_t(spark, root, "users"), _t(spark, root, "user_role"),
                                    _t(spark, root, "roles"), REQUIRED_CODES, require_all=False)


def _completed_links(spark: SparkSession, root: str) -> DataFrame:
    """All role links, with the default ones that were missing appended to a lasting table."""
    return access.append_default_roles(_t(spark, root, "users"), _t(spark, root, "user_role"), _t(spark, root, "roles"),
                                       Ledger(spark, job_dir(spark, root, "default_roles")))


def default_role_backfill(spark, root):
    """Appends the default links and returns all that the loaded links lack."""
    _completed_links(spark, root)
    return access.default_role_backfill(_t(spark, root, "users"), _t(spark, root, "user_role"),
                                        _t(spark, root, "roles"))


def hierarchy_descendants(spark, root):
    return access.hierarchy_descendants(_t(spark, root, "menus"))


def hierarchy_visible(spark, root):
    return access.hierarchy_visible(_t(spark, root, "users"), _t(spark, root, "user_role"),
                                    _t(spark, root, "roles"), _t(spark, root, "menus"))


def hierarchy_children(spark, root):
    return access.hierarchy_children(_t(spark, root, "menus"))


def menu_move_check(spark, root):
    return access.refused_moves(_t(spark, root, "menus"))


def access_review(spark: SparkSession, root: str) -> DataFrame:
    """Completes the role links with the missing default roles, then reviews every account over them."""
    return access.access_review(_t(spark, root, "users"), _completed_links(spark, root), _t(spark, root, "roles"),
                                _t(spark, root, "menus"))
