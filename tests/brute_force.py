"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby, permutations

from tests.samples import read_rows


def words(text):
    return [
        "".join(chars).lower()
        for is_alpha, chars in groupby(text or "", str.isalpha)
        if is_alpha
    ]


def year(review):
    year_match = re.match("[0-9]{4}", review["date"] or "")
    return int(year_match[0]) if year_match else None


def is_rated(review):
    return review["stars"] is not None and math.isfinite(review["stars"])


def stopwords(folder):
    return {row["line"].rstrip() for row in read_rows(folder, "stopword_lines")}


def categories(folder):
    by_business = defaultdict(set)
    for row in read_rows(folder, "businesses"):
        if row["categories"]:
            by_business[row["business_id"]] |= {
                category.strip() for category in row["categories"].split(",")
            }
    return by_business


def links(folder):
    return [
        (row["user_id"], row["business_id"]) for row in read_rows(folder, "reviews")
    ]


def build_adjacency(edges):
    graph = defaultdict(set)
    for user, business in edges:
        if user is not None and business is not None:
            graph["user", user].add(("business", business))
            graph["business", business].add(("user", user))
    return dict(graph)


def pagerank(edges, iterations=20):
    graph = build_adjacency(edges)
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(scores[neighbor] / len(graph[neighbor]) for neighbor in neighbors)
            for node, neighbors in graph.items()
        }
    return [
        (node[1], len(graph[node]), scores[node])
        for node in graph
        if node[0] == "business"
    ]


def core(edges, k):
    graph = build_adjacency(edges)
    while to_prune := {node for node, neighbors in graph.items() if len(neighbors) < k}:
        graph = {
            node: neighbors - to_prune
            for node, neighbors in graph.items()
            if node not in to_prune
        }
    return [(*node, len(neighbors)) for node, neighbors in graph.items()]


def components(edges):
    graph, rows = build_adjacency(edges), []
    while graph:
        members, frontier = set(), {next(iter(graph))}
        while frontier:
            members |= frontier
            frontier = set().union(*(graph.pop(node) for node in frontier)) - members
        businesses = [
            node_id for node_type, node_id in members if node_type == "business"
        ]
        rows += [
            (*node, min(businesses), len(members) - len(businesses), len(businesses))
            for node in members
        ]
    return rows


def jaccard_pairs(edges, min_users=1):
    users_by_business = {
        node_id: neighbors
        for (node_type, node_id), neighbors in build_adjacency(edges).items()
        if node_type == "business" and len(neighbors) >= min_users
    }
    return [
        (
            id_a,
            id_b,
            len(users_a & users_b),
            len(users_a & users_b) / len(users_a | users_b),
        )
        for (id_a, users_a), (id_b, users_b) in permutations(
            users_by_business.items(), 2
        )
    ]


def most_similar(edges, k, min_shared=2):
    ranks, rows = Counter(), []
    for id_a, id_b, n_shared, similarity in sorted(
        jaccard_pairs(edges), key=lambda pair: (-pair[3], pair[1])
    ):
        if n_shared >= min_shared and ranks[id_a] < k:
            ranks[id_a] += 1
            rows.append((id_a, ranks[id_a], id_b, n_shared, similarity))
    return rows


def adjusted_ratings(reviews, iterations=10):
    by_business = defaultdict(list)
    by_user = defaultdict(list)
    for review in filter(is_rated, reviews):
        user = review["user_id"]
        business = review["business_id"]
        if user is not None and business is not None:
            by_business[business].append((user, review["stars"]))
            by_user[user].append((business, review["stars"]))
    all_stars = [stars for ratings in by_user.values() for _, stars in ratings]
    mean = sum(all_stars) / len(all_stars)

    def compute_biases(ratings_by_key, other_biases):
        return {
            key: sum(
                stars - mean - other_biases[other_id] for other_id, stars in ratings
            )
            / (len(ratings) + 5)
            for key, ratings in ratings_by_key.items()
        }

    user_biases = dict.fromkeys(by_user, 0.0)
    for _ in range(iterations):
        business_biases = compute_biases(by_business, user_biases)
        user_biases = compute_biases(by_user, business_biases)
    return [
        (
            business_id,
            len(ratings),
            sum(stars for _, stars in ratings) / len(ratings),
            mean + business_biases[business_id],
        )
        for business_id, ratings in by_business.items()
    ]
