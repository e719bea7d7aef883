import json
import os
import re

import pytest
from feedlake.plans import recommendations
from oracle import assert_same

PROVIDERS = {"news_api": "NewsApi", "youtube": "Youtube"}


def clock(seconds):
    h, m, s = seconds // 3600, seconds // 60 % 60, seconds % 60
    return f"{h:02}:{m:02}" + (f":{s:02}" if s else "")


def answers(updates, subscribers, topics, integrations):
    """The bot one request at a time: update_id -> (chat_id, message, buttons)."""
    people = {s.telegram_id: s.asDict() for s in subscribers}
    topics = {t.id: t for t in topics}
    integrations = {i.id: (i.subscriber, json.loads(i.integration)["type"]) for i in integrations}
    out = {}
    for u in sorted({u.update_id: u for u in updates}.values(), key=lambda u: (u.ts, u.update_id)):
        text, data, message, buttons = (u.text or "").lower(), u.callback_data or "", None, []
        person = people.get(u.telegram_id, {"id": None, "timezone": "UTC", "publish_at": 68400})
        settled = person["timezone"] is not None and person["publish_at"] is not None
        settings = lambda: f"\n<b>Timezone:</b> {person['timezone']}\n<b>Publish at: {clock(person['publish_at'])}</b>"
        topic = re.fullmatch(r"tpc/([0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})/(in|dl)", data)
        integration = re.fullmatch(r"cfid/([0-9]+)/(in|dl)", data)
        if text.startswith("/list_topics") and settled:
            message = "Found the following topics 📝: "
            buttons = [(t.topic, f"tpc/{t.id}/in") for _, t in sorted(topics.items()) if t.owner == person["id"]]
        elif text.startswith("/list_integrations") and settled:
            message = "Found the following integrations ℹ️"
            buttons = [(f"#{i} - {PROVIDERS[k]}", f"cfid/{i}/in") for i, (o, k) in sorted(integrations.items()) if o == person["id"]]
        elif text.startswith("/get_settings") and settled:
            message = f"Your current settings ⚙️:\n{settings()}\n"
        elif text.startswith("/update_settings") and settled:
            person.update(timezone="UTC", publish_at=68400)
            message = f"Your new settings ⚙️:\n{settings()}\n"
        elif topic:
            key = topic[1].lower()
            if key not in topics:
                message = f"Topic #{key} <b>NOT FOUND</b>"
            elif topic[2] == "in":
                message = f"<b>{topics[key].topic} 📝</b> (language: {topics[key].lang.capitalize()})"
                buttons = [("Delete", f"tpc/{key}/dl")]
            else:
                message = f"Topic {topics.pop(key).topic} (id #{key}) <b>DELETED</b>"
        elif integration and int(integration[1]) < 2**63:
            key = int(integration[1])
            if key not in integrations:
                message = f"Integration #{key} <b>NOT FOUND</b>"
            elif integration[2] == "in":
                message, buttons = f" #<b>{key}</b> - <b>{integrations[key][1]}</b>", [("Delete", f"cfid/{key}/dl")]
            else:
                message = f"Integration #{key} ({PROVIDERS[integrations.pop(key)[1]]}) <b>DELETED</b>"
        if message is not None:
            out[u.update_id] = (u.chat_id, message, buttons)
    return out, set(topics), set(integrations)


def outbox(df):
    rows = df.collect()
    by_id = {r.update_id: (r.chat_id, r.message, [tuple(b) for b in r.buttons]) for r in rows}
    assert len(by_id) == len(rows)
    return by_id


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_coverage(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(recommendations.topic_coverage(spark, base), base, recommendations.TOPIC_COVERAGE_SQL)
