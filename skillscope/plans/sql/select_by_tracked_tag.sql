-- include: qa_common
-- Archive questions of the interval, once per tracked term equal to one of their tags.
, tagged AS (
  SELECT *, unnest(list_distinct(tags)) AS _tag FROM question_archive
  WHERE creation_date >= 1709251200 AND creation_date < 1717113600
)
SELECT v.term AS request_tag, question_id, tags, creation_date, last_activity_date, last_edit_date, is_answered,
       view_count, answer_count, score, content_license, link, title, closed_date,
       closed_reason, accepted_answer_id, protected_date, bounty_amount, bounty_closes_date,
       locked_date, community_owned_date,
       owner.reputation AS owner_reputation, owner.user_id AS owner_user_id,
       owner.user_type AS owner_user_type, owner.profile_image AS owner_profile_image,
       owner.display_name AS owner_display_name, owner.link AS owner_link,
       owner.accept_rate AS owner_accept_rate
FROM tagged t JOIN vocab v ON t._tag = v.term
