SELECT member_id, left(email, 3) || '***@***.com' AS email_masked, enrollment_date,
       enrollment_source, member_status, tier, opt_in_email, opt_in_sms
FROM loyalty_members
