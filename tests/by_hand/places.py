"""Brute-force reference implementations of the geospatial and connected-component jobs."""

import math
import re
from collections import defaultdict
from itertools import product
from statistics import fmean

import numpy as np

from tests.by_hand.values import WHITE_SPACE, is_finite
from tests.support.tables import group_rows, select_fields


def distances_km(point, targets):
    """Return the haversine distance in km from a (latitude, longitude) point to each row of `targets`."""
    delta_lat, delta_lon = np.radians(targets - point).T
    cos_product = np.cos(np.radians(point[0])) * np.cos(np.radians(targets[:, 0]))
    return (
        2
        * 6371
        * np.arcsin(
            np.minimum(
                1,
                np.sqrt(
                    np.sin(delta_lat / 2) ** 2
                    + cos_product * np.sin(delta_lon / 2) ** 2
                ),
            )
        )
    )


def connected_components(adjacency):
    """Yield the connected components of a graph given as a mapping from each node to its neighbours."""
    visited = set()
    for start in adjacency:
        if start not in visited:
            visited.add(start)
            component = [start]
            for node in component:
                component += (unvisited := set(adjacency[node]) - visited)
                visited |= unvisited
            yield component


def _filter_valid_coordinates(rows, prefix="geo_"):
    for row in rows:
        point = row[f"{prefix}latitude"], row[f"{prefix}longitude"]
        if all(map(is_finite, point)) and abs(point[0]) <= 90 and abs(point[1]) <= 180:
            yield row | {"point": point}


def nearest_postcode_check(tables):
    centroids = sorted(
        _filter_valid_coordinates(tables.rows("postcode_geo"), prefix=""),
        key=lambda centroid: centroid["postcode"],
    )
    points = np.array([centroid["point"] for centroid in centroids])
    for row in _filter_valid_coordinates(tables.rows("rental")) if centroids else ():
        distances = distances_km(row["point"], points)
        nearest = centroids[distances.argmin()]["postcode"]
        result = {
            "nearest_postcode": nearest,
            "distance_km": distances.min(),
            "agrees": nearest == row["postcode"],
        }
        yield select_fields(row, "rental_id postcode") | result


def comparable_offers(tables):
    geocoded_rows = _filter_valid_coordinates(tables.rows("rental"))
    priced_rows = [
        row
        for row in geocoded_rows
        if is_finite(row["preis_qm_kalt"]) and row["preis_qm_kalt"] > 0
    ]
    for _, rows in group_rows(
        sorted(priced_rows, key=lambda row: row["rental_id"]), "num_rooms"
    ):
        points = np.array([row["point"] for row in rows])
        for row in rows:
            distances = distances_km(row["point"], points)
            candidate_indices = distances.argsort(stable=True)[:6]
            nearest_indices = [
                i for i in candidate_indices if rows[i] is not row and distances[i] <= 2
            ][:5]
            mean_price = (
                fmean(rows[i]["preis_qm_kalt"] for i in nearest_indices)
                if nearest_indices
                else None
            )
            yield {
                "rental_id": row["rental_id"],
                "comparables": len(nearest_indices),
                "comparable_price": mean_price,
                "farthest_km": max(distances[nearest_indices], default=None),
                "price_ratio": mean_price and row["preis_qm_kalt"] / mean_price,
            }


def dense_offer_areas(tables):
    counts = defaultdict(int)
    for row in _filter_valid_coordinates(tables.rows("rental")):
        counts[tuple(math.floor(100 * degrees) for degrees in row["point"])] += 1
    dense_cells = {cell for cell, count in counts.items() if count >= 3}
    adjacency = {
        (y, x): dense_cells & set(product(range(y - 1, y + 2), range(x - 1, x + 2)))
        for y, x in dense_cells
    }
    for cells in connected_components(adjacency):
        area = dict(zip(["area_y", "area_x"], min(cells)))
        area |= {"area_cells": len(cells), "area_offers": sum(map(counts.get, cells))}
        yield from (
            {"cell_y": y, "cell_x": x, "offers": counts[y, x]} | area for y, x in cells
        )


def same_flat_groups(tables):
    graph = defaultdict(list)
    for row in tables.rows("rental"):
        address, description = (
            re.sub(f"[{WHITE_SPACE}]+", " ", (row[column] or "").lower()).strip(" ")
            for column in ("address", "freetext_property_description")
        )
        match_keys = [("offer", row["site"], row["offer_id"])]
        if address:
            match_keys.append(
                ("address", row["postcode"], row["num_rooms"], row["area"], address)
            )
        if len(description) >= 100:
            match_keys.append(
                ("description", row["postcode"], row["num_rooms"], description)
            )
        for match_key in match_keys:
            graph[row["rental_id"]].append(match_key)
            graph[match_key].append(row["rental_id"])
    for component in connected_components(graph):
        ids = [node for node in component if isinstance(node, int)]
        yield from (
            {"rental_id": rental_id, "group_id": min(ids), "group_size": len(ids)}
            for rental_id in ids
        )
