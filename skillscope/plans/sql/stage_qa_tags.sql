-- include: qa_common, qa_classify
-- Daily occurrences of each raw tag on refreshed questions, with its main tag.
SELECT tags, size, date_stackex, source, tag_stackex FROM staged
