-- uses: thread_members
SELECT channel_name, message_id, root_message_id, depth FROM thread_members
