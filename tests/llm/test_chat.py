import hashlib

from tessera.llm import chat

EVENTS = "conv_id long, message long, seq long, op string, role string, text string"

# Conversations made up for the test.
LOG = [
    (1, 1, 0, "start", "user", "Hi"), (1, 1, 1, "delta", None, " there"), (1, 1, 9, "edit", None, "Hello </turn> \\<"),
    (1, 2, 2, "start", "assistant", None), (1, 2, 4, "delta", None, "Wr"), (1, 2, 5, "regenerate", None, None),
    (1, 2, 7, "delta", None, "ght"), (1, 2, 6, "delta", None, "Ri"),
    (2, 1, 0, "start", "a>b", "x"), (2, 2, 1, "start", None, None), (3, 1, 0, "delta", None, "orphan"),
]


def test_events_fold_into_final_messages_and_read_back(spark):
    log = spark.createDataFrame(LOG, EVENTS)
    rendered = chat.render(chat.fold_messages(log))
    first = {r["role"]: r for r in rendered.where("conv_id = 1").collect()}
    assert first["assistant"]["text"] == "Right" and first["assistant"]["formatted"] == "<turn assistant>Right</turn>\n"
    assert first["user"]["formatted"].count("</turn>") == 1
    back = {(r["conv_id"], r["position"]): (r["role"], r["text"], r["learned"]) for r in chat.read_back(rendered).collect()}
    assert back == {(1, 0): ("user", "Hello </turn> \\<", None), (1, 2): ("assistant", "Right", "Right"),
                    (2, 0): ("a>b", "x", None), (2, 1): ("", "", None), (3, 0): ("", "orphan", None)}


def test_digests_stream_in_order(spark):
    rows = [(c, i, "assistant" if i % 2 else "user", f"text {i} " * 5) for c in range(3) for i in range(3000 if c == 1 else 4)]
    turns = chat.read_back(chat.render(spark.createDataFrame(rows, "conv_id long, position long, role string, text string")))
    got = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    own = [r for r in rows if r[0] == 1]
    assert got[1]["n_turns"] == 3000 and len(got) == 3
    assert got[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in own).encode()).hexdigest()
    assert got[1]["loss_chars"] == sum(len(t) for _, _, r, t in own if r == "assistant")


def test_empty_log(spark):
    none = spark.createDataFrame([], EVENTS)
    assert chat.conversation_digests(chat.read_back(chat.render(chat.fold_messages(none)))).count() == 0
