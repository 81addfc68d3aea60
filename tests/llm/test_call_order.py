import random

from accountlens.llm import call_order
from accountlens.llm.call_order import MAX_LONG, add_dependency_order
from accountlens.sources.literals import create_small_dataframe

CALLS_SCHEMA = (
    "conversation bigint, call_id bigint, turn bigint, depends_on array<bigint>"
)


def places(spark, conversations):
    """Return ``(due, level)`` for each call, given conversations as lists of ``(turn, depends_on)`` tuples."""
    rows = [
        (conv_id, n, *call)
        for conv_id, calls in enumerate(conversations)
        for n, call in enumerate(calls)
    ]
    result = [[None] * len(calls) for calls in conversations]
    for row in add_dependency_order(
        create_small_dataframe(spark, rows, CALLS_SCHEMA)
    ).collect():
        result[row.conversation][row.call_id] = row.due, row.level
    return result


def brute_force(calls):
    """Compute ``(due, level)`` by repeated edge relaxation. Only a cycle can raise a level to the number of calls."""
    order = [(turn, 0) for turn, _ in calls]
    for _ in range(4 * len(calls)):
        for n, (_, dependencies) in enumerate(calls):
            order[n] = max(
                [order[n], *((order[m][0], order[m][1] + 1) for m in dependencies)]
            )
    return [(due, level if level < len(calls) else MAX_LONG) for due, level in order]


def test_random_graphs_with_ties_and_cycles_match_brute_force(spark):
    rng, conversations = random.Random(1), []
    for conv_id in range(300):
        n_calls, n_turns = rng.randint(1, 9), rng.choice([1, 3, 20])
        candidates = [range(n_calls if conv_id % 3 == 0 else n) for n in range(n_calls)]
        conversations.append(
            [
                (rng.randrange(n_turns), [m for m in ids if rng.random() < 0.25])
                for ids in candidates
            ]
        )
    assert places(spark, conversations) == list(map(brute_force, conversations))


def test_long_chains_converge_in_few_iterations_and_skip_converged_conversations(
    spark, monkeypatch
):
    row_counts = []
    original_advanced = call_order._advanced

    def advanced_spy(routes):
        row_counts.append(routes.count())
        return original_advanced(routes)

    monkeypatch.setattr(call_order, "_advanced", advanced_spy)
    reversed_chain = [(-n, [n - 1][:n]) for n in range(100)]
    diamonds_in_one_turn = [
        (0, [n - n % 3] if n % 3 else [n - 1, n - 2][:n]) for n in range(100)
    ]
    cycle = [(-n, [(n - 1) % 99]) for n in range(99)]
    conversations = [
        reversed_chain,
        diamonds_in_one_turn,
        cycle,
        *[[(1, []), (0, [0])]] * 1000,
    ]
    assert places(spark, conversations) == list(map(brute_force, conversations))
    assert len(row_counts) <= 18
    assert sum(count > 1000 for count in row_counts) == 2
