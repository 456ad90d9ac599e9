-- Shared steps of the Q&A checks: flat items, newest versions, backfill and prune.
WITH qi AS (
  SELECT page_id AS _page_id, fetched_at AS _fetched_at,
         i.question_id, i.tags, i.creation_date, i.last_activity_date, i.last_edit_date, i.is_answered,
         i.view_count, i.answer_count, i.score, i.content_license, i.link, i.title, i.closed_date,
         i.closed_reason, i.accepted_answer_id, i.protected_date, i.bounty_amount, i.bounty_closes_date,
         i.locked_date, i.community_owned_date,
         i.owner.reputation AS owner_reputation, i.owner.user_id AS owner_user_id,
         i.owner.user_type AS owner_user_type, i.owner.profile_image AS owner_profile_image,
         i.owner.display_name AS owner_display_name, i.owner.link AS owner_link,
         i.owner.accept_rate AS owner_accept_rate
  FROM (SELECT page_id, fetched_at, unnest(items) AS i FROM question_pages)
), ai AS (
  SELECT page_id AS _page_id, fetched_at AS _fetched_at,
         i.answer_id, i.question_id, i.creation_date, i.last_activity_date, i.last_edit_date, i.score,
         i.is_accepted, i.content_license,
         i.owner.reputation AS owner_reputation, i.owner.user_id AS owner_user_id,
         i.owner.user_type AS owner_user_type, i.owner.profile_image AS owner_profile_image,
         i.owner.display_name AS owner_display_name, i.owner.link AS owner_link,
         i.owner.accept_rate AS owner_accept_rate
  FROM (SELECT page_id, fetched_at, unnest(items) AS i FROM answer_pages)
), dq AS (
  SELECT * EXCLUDE (_page_id, _fetched_at) FROM qi
  QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC NULLS LAST,
                             score DESC NULLS LAST, _fetched_at DESC, _page_id DESC) = 1
), da AS (
  SELECT * EXCLUDE (_page_id, _fetched_at) FROM ai
  QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY last_activity_date DESC NULLS LAST,
                             score DESC NULLS LAST, _fetched_at DESC, _page_id DESC) = 1
), vocab AS (
  SELECT term, technology, CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS rank
  FROM (SELECT lower(technology) AS term, arg_min(technology, pos) AS technology, min(pos) AS pos
        FROM (SELECT technology, row_number() OVER (ORDER BY import_ts, count DESC, technology) AS pos
              FROM tech_vocabulary WHERE technology IS NOT NULL AND technology <> '')
        GROUP BY lower(technology))
), missing AS (
  SELECT DISTINCT question_id FROM ai WHERE question_id IS NOT NULL
  EXCEPT SELECT question_id FROM qi
), arch AS (
  SELECT question_id, tags, creation_date, last_activity_date, last_edit_date, is_answered,
         view_count, answer_count, score, content_license, link, title, closed_date,
         closed_reason, accepted_answer_id, protected_date, bounty_amount, bounty_closes_date,
         locked_date, community_owned_date,
         owner.reputation AS owner_reputation, owner.user_id AS owner_user_id,
         owner.user_type AS owner_user_type, owner.profile_image AS owner_profile_image,
         owner.display_name AS owner_display_name, owner.link AS owner_link,
         owner.accept_rate AS owner_accept_rate
  FROM question_archive WHERE question_id IN (SELECT question_id FROM missing)
  QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC NULLS LAST,
                             score DESC NULLS LAST) = 1
), bq AS (
  SELECT * FROM dq UNION ALL SELECT * FROM arch
), off AS (
  SELECT question_id FROM bq
  WHERE tags IS NOT NULL AND (SELECT count(*) FROM vocab) > 0
    AND NOT EXISTS (SELECT 1 FROM vocab WHERE contains(array_to_string(bq.tags, ','), vocab.term))
), kq AS (
  SELECT * FROM bq WHERE question_id NOT IN (SELECT question_id FROM off)
), ka AS (
  SELECT * FROM da WHERE question_id IS NULL OR question_id NOT IN (SELECT question_id FROM off)
)
