-- include: qa_common, qa_classify
-- The staged raw-tag table after recomputing three days: equal to a full staging on unchanged inputs.
SELECT tags, size, date_stackex, source, tag_stackex FROM staged
