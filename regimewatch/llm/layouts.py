"""Layout augmentation for labelled pages, so that a model learns article features rather than site-specific layouts."""

import random
from collections import defaultdict
from itertools import pairwise

from regimewatch.llm.dom import Page, Role
from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Roles that sites use to group elements, and roles they use in place of a paragraph.
_CONTAINER_ROLES = (Role.DIVISION, Role.DIVISION, Role.LIST, Role.ITEM)
_TEXT_CONTAINER_ROLES = (Role.DIVISION, Role.ITEM)
_MOVE_CHANCE = 0.3
_BOX_CHANCE = 0.6
_RETAG_CHANCE = 0.2
_MAX_RUNS = 5


def varied_page(html: bytes) -> Page:
    """Parse a page and randomly move, wrap and retag its elements, seeded by the HTML so the result is deterministic.

    Text blocks and their order are preserved, so their labels remain valid.
    """
    page, rng = Page(html), random.Random(html)
    children = defaultdict(list)
    for node, parent in enumerate(page.parents):
        children[parent].append(node)
    for node in range(len(page.parents)):
        child_nodes = children[node]
        if node and rng.random() < _RETAG_CHANCE:
            page.roles[node] = rng.choice(
                _CONTAINER_ROLES if child_nodes else _TEXT_CONTAINER_ROLES
            )
        if child_nodes and rng.random() < _MOVE_CHANCE:
            _nest_in_largest_sibling(child_nodes, children, rng)
        for _ in range(rng.randrange(3) if child_nodes else 0):
            children[node] = _wrap_in_containers(children[node], page, children, rng)
    _update_parents_and_depths(page, children)
    return page


def _nest_in_largest_sibling(
    siblings: list[int], children: dict[int, list[int]], rng: random.Random
) -> None:
    """Move a random element into the sibling with the most children, simulating an ad embedded in an article."""
    moved_node = rng.choice(siblings)
    new_parent = max(siblings, key=lambda node: len(children[node]))
    if moved_node != new_parent and len(children[new_parent]) > 1:
        siblings.remove(moved_node)
        children[new_parent].append(moved_node)


def _wrap_in_containers(
    siblings: list[int], page: Page, children: dict[int, list[int]], rng: random.Random
) -> list[int]:
    """Split the siblings into consecutive runs and wrap some in a new container, simulating columns and sections."""
    split_points = sorted(
        rng.sample(
            range(1, len(siblings)), rng.randrange(min(len(siblings), _MAX_RUNS))
        )
    )
    regrouped = []
    for start, stop in pairwise([0, *split_points, len(siblings)]):
        run = siblings[start:stop]
        if rng.random() < _BOX_CHANCE:
            container = page.add_node(0, rng.choice(_CONTAINER_ROLES), claim=0)
            children[container], run = run, [container]
        regrouped += run
    return regrouped


def _update_parents_and_depths(page: Page, children: dict[int, list[int]]) -> None:
    stack = [0]
    while stack:
        parent = stack.pop()
        for node in children[parent]:
            page.parents[node], page.depths[node] = parent, page.depths[parent] + 1
        stack += children[parent]
