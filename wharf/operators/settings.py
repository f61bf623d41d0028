"""Per-environment deploy settings.

Each environment names a destination workspace, a source repository
directory, the item types in scope and two switches.  A missing switch takes
the shipped default: publish runs (``publish_skip`` false), unpublish is
skipped (``unpublish_skip`` true).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shipped defaults of the two switches.
PUBLISH_SKIP_DEFAULT = False
UNPUBLISH_SKIP_DEFAULT = True

# The four switch combinations, by name: (publish_skip, unpublish_skip).
MODES = {
    "upsert": (False, True),
    "mirror": (False, False),
    "prune": (True, False),
    "hold": (True, True),
}


class DeployError(ValueError):
    """A deploy cannot run: unknown environment, missing setting, bad rows."""


@dataclass(frozen=True)
class Settings:
    """One environment's settings, held on the driver."""

    environment: str
    workspace_id: str | None
    repository_directory: str | None
    item_types_in_scope: tuple[str, ...] | None
    publish_skip: bool = PUBLISH_SKIP_DEFAULT
    unpublish_skip: bool = UNPUBLISH_SKIP_DEFAULT

    @property
    def mode(self) -> str:
        for name, switches in MODES.items():
            if switches == (self.publish_skip, self.unpublish_skip):
                return name
        raise AssertionError("unreachable")

    def require_complete(self) -> "Settings":
        missing = [
            name
            for name, value in (
                ("workspace_id", self.workspace_id),
                ("repository_directory", self.repository_directory),
                ("item_types_in_scope", self.item_types_in_scope),
            )
            if value is None
        ]
        if missing:
            raise DeployError(f"environment {self.environment!r} lacks {', '.join(missing)}")
        return self

    @classmethod
    def from_config(cls, config: Mapping, environment: str) -> "Settings":
        """From a parsed config mapping: each setting maps environment -> value.

        Layout: ``core.workspace_id``, ``core.repository_directory``,
        ``core.item_types_in_scope``, ``publish.skip``, ``unpublish.skip``.
        """
        core = config.get("core") or {}
        known = set()
        for section in (core.get("workspace_id"), core.get("repository_directory"), core.get("item_types_in_scope")):
            known |= set(section or {})
        if environment not in known:
            raise DeployError(f"unknown environment {environment!r}")

        def pick(section, name, default=None):
            values = (section or {}).get(name) or {}
            value = values.get(environment)
            return default if value is None else value

        types = pick(core, "item_types_in_scope")
        return cls(
            environment=environment,
            workspace_id=pick(core, "workspace_id"),
            repository_directory=pick(core, "repository_directory"),
            item_types_in_scope=None if types is None else tuple(types),
            publish_skip=bool(pick(config.get("publish"), "skip", PUBLISH_SKIP_DEFAULT)),
            unpublish_skip=bool(pick(config.get("unpublish"), "skip", UNPUBLISH_SKIP_DEFAULT)),
        )

    @classmethod
    def from_table(cls, config: DataFrame, environment: str) -> "Settings":
        """From a ``deploy_config`` table (environment names are unique)."""
        rows = resolve_settings(config).where(F.col("environment") == F.lit(environment)).collect()
        if not rows:
            raise DeployError(f"unknown environment {environment!r}")
        if len(rows) > 1:
            raise DeployError(f"environment {environment!r} is configured twice")
        r = rows[0]
        types = r["item_types_in_scope"]
        return cls(
            environment=r["environment"],
            workspace_id=r["workspace_id"],
            repository_directory=r["repository_directory"],
            item_types_in_scope=None if types is None else tuple(types),
            publish_skip=r["publish_skip"],
            unpublish_skip=r["unpublish_skip"],
        )


def mode_of(publish_skip: Column, unpublish_skip: Column) -> Column:
    return (
        F.when(~publish_skip & unpublish_skip, "upsert")
        .when(~publish_skip & ~unpublish_skip, "mirror")
        .when(publish_skip & ~unpublish_skip, "prune")
        .otherwise("hold")
    )


def resolve_settings(config: DataFrame) -> DataFrame:
    """Apply the shipped defaults to missing switches and name the mode."""
    ps = F.coalesce(F.col("publish_skip"), F.lit(PUBLISH_SKIP_DEFAULT))
    us = F.coalesce(F.col("unpublish_skip"), F.lit(UNPUBLISH_SKIP_DEFAULT))
    return config.select(
        "environment",
        "workspace_id",
        "repository_directory",
        "item_types_in_scope",
        ps.alias("publish_skip"),
        us.alias("unpublish_skip"),
        mode_of(ps, us).alias("mode"),
    )


def directory_row_counts(repo_items: DataFrame) -> DataFrame:
    """Rows per repository directory (partial aggregation keeps it small)."""
    return repo_items.groupBy("repository_directory").agg(F.count(F.lit(1)).alias("dir_rows"))


def resolve_environment_settings(config: DataFrame, repo_items: DataFrame) -> DataFrame:
    """Resolved settings plus ``usable``: all three settings set and the
    directory present in the snapshot."""
    resolved = resolve_settings(config)
    dirs = directory_row_counts(repo_items)
    joined = resolved.join(dirs, "repository_directory", "left")
    usable = (
        F.col("workspace_id").isNotNull()
        & F.col("repository_directory").isNotNull()
        & F.col("item_types_in_scope").isNotNull()
        & F.coalesce(F.col("dir_rows") > 0, F.lit(False))
    )
    return joined.select(
        "environment",
        "workspace_id",
        "repository_directory",
        "item_types_in_scope",
        "publish_skip",
        "unpublish_skip",
        "mode",
        usable.alias("usable"),
    )
