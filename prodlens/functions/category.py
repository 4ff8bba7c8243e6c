"""Parse category path text into nodes.

A path looks like ``|Books[1]|Subjects[2]|History[3]``.  It is cut at ``|`` and
empty pieces are dropped.  A piece ending in ``]`` that contains ``[`` names a
node whose id is the text between its last ``[`` and the final ``]`` and whose
title is everything before that ``[`` (inner brackets kept, so ``Name [x][7]``
is titled ``Name [x]``).  Any other piece is both id and title.  An empty title
is NULL.  All of it is string functions, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_pieces(path: Column) -> Column:
    """Non-empty pieces of a path, in order."""
    return F.filter(F.split(path, r"\|"), lambda piece: piece != F.lit(""))


def _bracketed(piece: Column) -> Column:
    return piece.endswith(F.lit("]")) & piece.contains(F.lit("["))


def node_id(piece: Column) -> Column:
    tail = F.substring_index(piece, "[", -1)
    return F.when(_bracketed(piece), F.substring(tail, F.lit(1), F.length(tail) - F.lit(1))).otherwise(piece)


def node_title(piece: Column) -> Column:
    tail = F.substring_index(piece, "[", -1)
    head = F.substring(piece, F.lit(1), F.length(piece) - F.length(tail) - F.lit(1))
    title = F.when(_bracketed(piece), head).otherwise(piece)
    return F.nullif(title, F.lit(""))


def path_nodes(path: Column) -> Column:
    """The nodes of a path as ``array<struct<title, category_id>>``, root first."""
    return F.transform(
        path_pieces(path),
        lambda piece: F.struct(node_title(piece).alias("title"), node_id(piece).alias("category_id")),
    )


def path_node_ids(path: Column) -> Column:
    """Category ids of a path's nodes, root first."""
    return F.transform(path_pieces(path), node_id)


def leaf_id(path: Column) -> Column:
    """Category id of a path's last node (NULL for a path without nodes)."""
    pieces = path_pieces(path)
    return F.when(F.size(pieces) > 0, node_id(F.element_at(pieces, -1)))
