SELECT
    (SELECT count(*) FROM interviews WHERE interview_status = 'Scheduled') AS interviews_scheduled,
    (SELECT count(*) FROM interviews WHERE interview_status = 'Completed') AS interviews_completed,
    (SELECT count(*) FROM interviews WHERE interview_status = 'Cancelled') AS interviews_cancelled,
    (SELECT count(*) FROM interviews WHERE interview_status = 'No-Show') AS interviews_no_show
