SELECT unnest(['registrations', 'members', 'messages', 'chats']) AS table_name
